"""Test queries on small synthetic datasets against hand-calculated results."""

import datetime

import pytest

from epitide.operators.enrichment import GDP_PER_CAPITA, POPULATION
from epitide.queries import enrichment, exploration, notes, quality, serving, waves
from tests.compare import sorted_rows
from tests.datasets import (
    NAN,
    FIXED_TIMESTAMP,
    day,
    make_report,
    make_request,
    write_sources,
)

D0, D1, D2, D3 = map(day, range(4))
MAX_DATE = datetime.date.max


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    """Write the example source tables and return their directory.

    Country A has a revision, a missing day and a day with both national and provincial reports.
    B shares A's ISO code. C's latest population is null. The report with a null country has an
    ISO code with no match in geo_index.
    """
    return write_sources(
        tmp_path_factory.mktemp("worked"),
        case_reports=[
            make_report("A", 0, 10, 10, iso3166_1="AA"),
            make_report("A", 1, 30, 20, iso3166_1="AA"),
            make_report(
                "A", 1, 10, 10, iso3166_1="AA", province_state="North", fips="01"
            ),
            make_report("A", 3, 35, 2, iso3166_1="AA"),
            make_report("A", 1, 4, 4, case_type="Deaths", iso3166_1="ZZ"),
            make_report("B", 0, 5, 5, iso3166_1="AA"),
            make_report("B", 0, 5, 5, iso3166_1="AA"),
            make_report("C", 0, -1, None, iso3166_1="CC"),
            make_report(None, 0, 1, 1, iso3166_1="XX"),
        ],
        geo_index=rows(
            "geo_id iso_alpha2 level",
            ("g0", "AA", "State"),
            ("g1", "AA", "Country"),
            ("g2", "AA", "Country"),
            ("g3", "CC", "Country"),
        ),
        indicators=rows(
            "geo_id variable date value",
            ("g1", POPULATION, D0, 900.0),
            ("g1", POPULATION, D1, 1000.0),
            ("g1", GDP_PER_CAPITA, D0, 7.0),
            ("g2", POPULATION, D2, 5.0),
            ("g3", POPULATION, D0, 50.0),
            ("g3", POPULATION, D1, NAN),
        ),
        vaccinations=rows(
            "country_region date people_fully_vaccinated_per_hundred",
            ("A", D1, 1.0),
            ("A", D1, 2.0),
            ("A", D2, 3.0),
            ("a", D1, 9.0),
        ),
        demographics=rows("fips", ["01"], ["01"], ["02"]),
        api_requests=[
            make_request(1, "rolling_average", country="A", window_size="2"),
            make_request(
                2, "rolling_average", country="A", window_size="2", start_date=str(D1)
            ),
            make_request(3, "cases", country="A", case_type="Deaths"),
            make_request(4, "cases", country="A", start_date=str(D2), end_date=str(D2)),
            make_request(5, "rolling_average", country="A", window_size="31"),
            make_request(6, "vaccinations", country="A", end_date=str(D1)),
        ],
        annotations=rows(
            "annotation_id iso3166_1 date case_type comment_text",
            ("n1", "AA", D0, "Confirmed", "first"),
            ("n2", "AA", D2, "Confirmed", "gap"),
        ),
        external_sources=rows(
            "source_id related_countries date_range",
            ("s1", ["A", "A", "Q", None], {"start": D1}),
        ),
        query_log=rows(
            "query_id query_text bytes_scanned total_elapsed_time start_time",
            ("q1", "FROM National_Daily_Cases", 10, 1, FIXED_TIMESTAMP),
            ("q2", "FROM national_daily_cases", None, 3, FIXED_TIMESTAMP),
            (
                "q3",
                "FROM case_reports GROUP BY date",
                500,
                9,
                FIXED_TIMESTAMP.replace(hour=13),
            ),
            ("q4", "FROM case_reports", 900, 9, FIXED_TIMESTAMP),
        ),
    )


FULL_PANEL = [
    ("A", D0, 10, 10.0, None, None),
    ("A", D1, 30, 20.0, 10.0, 2.0),
    ("A", D2, None, None, None, 3.0),
    ("A", D3, 2, 14.0, None, None),
    ("B", D0, 10, 10.0, None, None),
    ("C", D0, None, None, None, None),
]

EXPECTED = {
    enrichment.latest_indicators: [
        ("g1", POPULATION, D1, 1000.0),
        ("g1", GDP_PER_CAPITA, D0, 7.0),
        ("g2", POPULATION, D2, 5.0),
        ("g3", POPULATION, D1, None),
    ],
    enrichment.country_indicators: [
        ("g1", "AA", 7.0, 1000.0, True),
        ("g2", "AA", None, 5.0, True),
        ("g3", "CC", None, None, True),
    ],
    enrichment.enriched_cases_build: [
        ("A", D0, "AA", 10, 10, None, "AA", 7.0, 1000.0),
        ("A", D1, "AA", 40, 30, 2.0, "AA", 7.0, 1000.0),
        ("A", D3, "AA", 35, 2, None, "AA", 7.0, 1000.0),
        ("B", D0, "AA", 10, 10, None, "AA", 7.0, 1000.0),
        ("C", D0, "CC", -1, None, None, "CC", None, None),
        (None, D0, "XX", 1, 1, None, None, None, None),
    ],
    enrichment.enrichment_match_rate: [(6, 5, pytest.approx(83.3333333))],
    enrichment.unenriched_countries: [(None, 1, 1)],
    enrichment.country_outcomes: [
        ("A", "AA", 40, 30, 4, 1000.0),
        ("B", "AA", 10, 10, None, 1000.0),
    ],
    exploration.table_extents: [
        ("case_reports", 9, D0, D3),
        ("indicators", 6, D0, D2),
        ("report_changes", 0, None, None),
        ("vaccinations", 4, D1, D2),
    ],
    exploration.dataset_extent: [(9, D0, D3, 3, 3)],
    exploration.rows_by_case_type: [("Confirmed", 8), ("Deaths", 1)],
    exploration.reporting_granularity: [
        ("all", None, 9, 1, 8),
        ("case_type", "Confirmed", 8, 1, 7),
        ("case_type", "Deaths", 1, 0, 1),
    ],
    exploration.top_provinces: [
        ("A", 1, None, 3),
        ("A", 2, "North", 1),
        ("B", 1, None, 2),
        ("C", 1, None, 1),
    ],
    exploration.fips_match_counts: [
        ("A", 5, 1, 2),
        ("B", 2, 0, 0),
        ("C", 1, 0, 0),
        (None, 1, 0, 0),
    ],
    exploration.vaccination_name_coverage: [("A", True, 1), ("a", False, 1)],
    exploration.weekly_deaths: [("A", D1, 4)],
    exploration.query_log_search: [
        (1, "q3", 500, 9, "FROM case_reports GROUP BY date"),
        (2, "q1", 10, 1, "FROM National_Daily_Cases"),
        (3, "q2", None, 3, "FROM national_daily_cases"),
    ],
    exploration.query_cost_comparison: [
        ("raw", 1, 500, 500.0, 9.0),
        ("rollup", 2, 10, 10.0, 2.0),
    ],
    quality.duplicate_report_keys: [("B", None, None, D0, "Confirmed", 2)],
    quality.negative_case_values: [("Confirmed", 1, -1)],
    quality.cumulative_decreases: [("A", "Confirmed", D3, 40, 35)],
    quality.reporting_gaps: [("A", "Confirmed", D0, D3, 3, 4, 1)],
    quality.quality_summary: [(9, 3, D0, D3, 1, 1, 0)],
    quality.new_case_mismatches: [("A", "Confirmed", D3, 2, -5, -7, 2)],
    quality.double_count_days: [("A", "Confirmed", D1, 1, 1, 30, 10, 40)],
    quality.granularity_periods: [
        ("A", 1, "national", D0, D0, 1),
        ("A", 2, "mixed", D1, D1, 1),
        ("A", 3, "national", D3, D3, 1),
        ("B", 1, "national", D0, D0, 1),
        ("C", 1, "national", D0, D0, 1),
    ],
    serving.case_requests_answer: [
        (1, D0, 10, 10, 10.0),
        (1, D1, 40, 30, 20.0),
        (1, D3, 35, 2, 16.0),
        (2, D1, 40, 30, 30.0),
        (2, D3, 35, 2, 16.0),
        (3, D1, 4, 4, None),
    ],
    serving.vaccination_requests_answer: [(6, D1, 1.0), (6, D1, 2.0)],
    serving.read_request_status: [
        (1, "rolling_average", "ok", 3),
        (2, "rolling_average", "ok", 2),
        (3, "cases", "ok", 1),
        (4, "cases", "not_found", 0),
        (5, "rolling_average", "invalid", None),
        (6, "vaccinations", "ok", 2),
    ],
    serving.dashboard_panels: [
        (period, *row) for period in ("1y", "30d", "90d", "all") for row in FULL_PANEL
    ],
    notes.annotated_cases: [
        ("n1", "AA", D0, "Confirmed", "first", "A", 10, 10),
        ("n1", "AA", D0, "Confirmed", "first", "B", 10, 10),
        ("n2", "AA", D2, "Confirmed", "gap", None, None, None),
    ],
    notes.source_case_context: [("s1", "A", 2, 32, 30), ("s1", "Q", 0, None, None)],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert sorted_rows(query(spark, worked_dir)) == EXPECTED[query]


def test_date_ranges_include_report_on_max_date(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        case_reports=[
            make_report("A", 0, 1, 1),
            make_report("A", 0, 4, 3, date=MAX_DATE),
        ],
        api_requests=[
            make_request(1, "rolling_average", country="A", end_date=str(MAX_DATE)),
            make_request(2, "cases", country="A", start_date="5000-01-01"),
        ],
    )
    expected = [(1, D0, 1, 1, 1.0), (1, MAX_DATE, 4, 3, 2.0), (2, MAX_DATE, 4, 3, None)]
    assert sorted_rows(serving.case_requests_answer(spark, source_dir)) == expected


def test_counts_annotations_within_wave_and_selects_nearest_to_peak(spark, tmp_path):
    """With one week of cases starting on day 7, the rolling mean is above its three-day lag on
    days 7 to 14 and below it on days 15 to 22."""
    counts = [0] * 7 + [7] * 7 + [0] * 12
    annotation_days = [("before", 6), ("b", 12), ("a", 16), ("last", 22), ("after", 23)]
    source_dir = write_sources(
        tmp_path,
        case_reports=[
            make_report("A", n, 0, count, iso3166_1="AA")
            for n, count in enumerate(counts)
        ],
        annotations=[
            make_report("A", n, annotation_id=name, iso3166_1="AA")
            for name, n in annotation_days
        ],
    )
    assert sorted_rows(waves.waves_with_annotations(spark, source_dir)) == [
        ("A", 1, day(14), 3, "a", 2)
    ]
