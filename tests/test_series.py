"""Test the national rollup and time series metrics against hand-computed values."""

import datetime

import pytest
from pyspark.sql.functions import lit

from epitide.functions.numbers import rounded_percent
from epitide.operators import dashboard, leaders, quality, rollup, series
from tests.compare import sorted_rows
from tests.datasets import NAN, make_national_daily_df, day, make_source_df, make_report


def build_national_daily(spark, *reports):
    return rollup.national_daily(make_source_df(spark, "case_reports", reports))


def collect_column(df, column, order_by="date"):
    return [row[column] for row in df.orderBy(order_by).collect()]


def test_rollup_sums_national_and_regional_rows_and_takes_max_iso_code(spark):
    daily_df = build_national_daily(
        spark,
        make_report("A", 0, 10, None, iso3166_1="AA"),
        make_report("A", 0, 4, None, iso3166_1="AB", province_state="North"),
        make_report("A", 0, 6, None, province_state="South"),
    )
    assert sorted_rows(daily_df) == [("A", "Confirmed", day(0), "AB", 20, None)]


def test_reported_and_derived_new_cases_differ_when_region_skips_a_day(spark):
    north = [
        make_report("A", 0, 10, 10),
        make_report("A", 1, 12, 2),
        make_report("A", 2, 15, 3),
    ]
    daily_df = build_national_daily(
        spark, *north, make_report("A", 0, 5, 5), make_report("A", 2, 7, 2)
    )
    assert collect_column(daily_df, "new_cases") == [15, 2, 5]
    assert collect_column(series.derive_new_cases(daily_df), "new_cases") == [
        None,
        -3,
        10,
    ]
    assert collect_column(
        quality.find_new_case_mismatches(daily_df), "discrepancy"
    ) == [-5, 5]
    assert collect_column(quality.find_cumulative_decreases(daily_df), "date") == [
        day(1)
    ]


@pytest.mark.parametrize(
    ("counts", "start", "expected"),
    [
        ([10, 20, 30], None, [10, 15, 25]),
        ([10, 20, 30], day(1), [20, 25]),
        ([None, 1, None, 3], None, [None, 1, 1, 3]),
        ({0: 4, 50: -8}, None, [4, -2]),
    ],
)
def test_rolling_average_uses_row_frame_and_resets_at_start_date(
    spark, counts, start, expected
):
    daily_df = make_national_daily_df(spark, {"A": counts, "B": [1000]})
    smoothed_df = series.rolling_average(daily_df, window=2, country="A", start=start)
    assert collect_column(smoothed_df, "rolling_avg_new_cases") == expected


@pytest.mark.parametrize("window", [0, 31, 2.5])
def test_rolling_average_rejects_invalid_window(spark, window):
    with pytest.raises(ValueError, match="from 1 to 30"):
        series.rolling_average(make_national_daily_df(spark, {}), window)


def test_case_series_is_sorted_by_date_and_prevents_sql_injection(spark):
    daily_df = make_national_daily_df(
        spark, {"O'Hara": {5: 5, 1: 1, 9: 9, 3: 3}, "B": [7]}
    )
    rows = series.get_case_series(daily_df, "O'Hara", end=day(5)).collect()
    assert [row["new_cases"] for row in rows] == [1, 3, 5]
    assert series.get_case_series(daily_df, "B' OR '1'='1").isEmpty()


def test_vaccination_series_returns_missing_values_as_null(spark):
    rows = [
        make_report("A", n, **{series.COVERAGE_COLUMN: value})
        for n, value in enumerate([1.5, NAN, None])
    ]
    vaccinations_df = make_source_df(
        spark, "vaccinations", [*rows, make_report("B", 1)]
    )
    assert collect_column(
        series.get_vaccination_series(vaccinations_df, "A"), series.COVERAGE_COLUMN
    ) == [1.5, None, None]
    assert (
        series.get_vaccination_series(vaccinations_df, start=day(1), end=day(1)).count()
        == 2
    )


def test_monthly_growth_uses_max_total_per_month(spark):
    totals = {0: 0, 15: 10, 16: 4, 80: 15}
    daily_df = build_national_daily(
        spark, *(make_report("A", offset, total) for offset, total in totals.items())
    )
    assert collect_column(
        series.compute_monthly_growth(daily_df), "mom_growth_pct", "month"
    ) == [None, None, 50.0]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (201, 20_000, 1.01),
        (-201, 20_000, -1.01),
        (1, 3, 33.33),
        (1, 0, None),
        (2**62, 2**62, 100),
    ],
)
def test_percentages_are_rounded_from_exact_quotient(spark, part, whole, expected):
    assert (
        spark.range(1).select(rounded_percent(lit(part), lit(whole))).first()[0]
        == expected
    )


def test_rankings_exclude_countries_missing_latest_date(spark):
    daily_df = build_national_daily(
        spark,
        make_report("Big", 0, 900),
        make_report("B", 1, 5),
        make_report("A", 1, 5),
    )
    assert sorted_rows(leaders.get_top_countries(daily_df)) == [
        (1, "A", 5),
        (2, "B", 5),
    ]


def test_peak_day_breaks_ties_by_earliest_date(spark):
    daily_df = build_national_daily(
        spark, make_report("A", 0, 5), make_report("A", 1, 9), make_report("A", 2, 13)
    )
    assert sorted_rows(leaders.get_top_peak_days(daily_df)) == [(1, "A", day(1), 4)]


def test_fill_date_gaps_zero_fills_and_clips_negative_counts(spark):
    filled_df = series.fill_date_gaps(
        make_national_daily_df(spark, {"A": {0: 5, 1: -2, 3: 7, 4: None}})
    )
    assert collect_column(filled_df, "new_cases") == [5, 0, 0, 7, 0]
    assert collect_column(filled_df, "reported") == [True, True, False, True, True]


@pytest.mark.parametrize(
    ("preset", "days"), [("30d", 31), ("90d", 91), ("1y", 366), ("all", 400)]
)
def test_date_preset_bounds_are_inclusive(spark, preset, days):
    assert (
        dashboard.filter_by_date_preset(
            make_national_daily_df(spark, {"A": range(400)}), preset
        ).count()
        == days
    )


def test_date_preset_accepts_explicit_end_date(spark):
    daily_df = make_national_daily_df(spark, {"A": range(400)})
    dates = collect_column(
        dashboard.filter_by_date_preset(daily_df, "30d", datetime.date(2023, 3, 9)),
        "date",
    )
    assert (dates[0], dates[-1]) == (
        datetime.date(2023, 2, 7),
        datetime.date(2023, 3, 9),
    )
