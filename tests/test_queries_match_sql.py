"""Compare queries with their DuckDB reference SQL on sample, edge-case and empty datasets."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from epitide.queries import (
    backfills,
    documents,
    enrichment,
    exploration,
    national,
    notes,
    profiles,
    quality,
    rebuild,
    series,
    serving,
    waves,
)
from tests.compare import assert_same_rows, sorted_rows, run_sql

DATA_SETS = ["sample_dir", "awkward_dir", "empty_dir"]
REFERENCE_SQL = {
    national.national_daily_build: national.NATIONAL_DAILY_SQL,
    national.national_daily_refresh: national.CORRECTED_NATIONAL_DAILY_SQL,
    national.national_daily_changeset: national.NATIONAL_DAILY_CHANGESET_SQL,
    national.case_series_lookup: national.CASE_SERIES_LOOKUP_SQL,
    national.country_list: national.COUNTRY_LIST_SQL,
    national.confirmed_daily: national.CONFIRMED_DAILY_SQL,
    series.rolling_average: series.ROLLING_AVERAGE_SQL,
    series.derived_new_cases: series.DERIVED_NEW_CASES_SQL,
    series.latest_series_rows: series.LATEST_SERIES_ROWS_SQL,
    series.monthly_growth: series.MONTHLY_GROWTH_SQL,
    series.fatality_rate_series: series.FATALITY_RATE_SERIES_SQL,
    series.regular_daily_series: series.REGULAR_DAILY_SERIES_SQL,
    series.vaccination_series: series.VACCINATION_SERIES_SQL,
    series.top_countries: series.TOP_COUNTRIES_SQL,
    series.fatality_rate_latest: series.FATALITY_RATE_LATEST_SQL,
    series.peak_days: series.PEAK_DAYS_SQL,
    serving.dashboard_panels: serving.DASHBOARD_PANELS_SQL,
    serving.date_preset: serving.DATE_PRESET_SQL,
    serving.case_requests_answer: serving.CASE_REQUESTS_ANSWER_SQL,
    serving.vaccination_requests_answer: serving.VACCINATION_REQUESTS_ANSWER_SQL,
    serving.read_request_status: serving.READ_REQUEST_STATUS_SQL,
    waves.trend_flags: waves.TREND_FLAGS_SQL,
    waves.wave_detection: waves.WAVES_SQL,
    waves.top_waves: waves.TOP_WAVES_SQL,
    waves.county_waves: waves.COUNTY_WAVES_SQL,
    waves.waves_refresh: waves.CORRECTED_WAVES_SQL,
    waves.waves_with_annotations: waves.WAVES_WITH_ANNOTATIONS_SQL,
    exploration.row_counts: exploration.ROW_COUNTS_SQL,
    exploration.source_catalog: exploration.SOURCE_CATALOG_SQL,
    exploration.weekly_deaths: exploration.WEEKLY_DEATHS_SQL,
    exploration.table_extents: exploration.TABLE_EXTENTS_SQL,
    exploration.dataset_extent: exploration.DATASET_EXTENT_SQL,
    exploration.rows_by_case_type: exploration.ROWS_BY_CASE_TYPE_SQL,
    exploration.reporting_granularity: exploration.REPORTING_GRANULARITY_SQL,
    exploration.top_provinces: exploration.TOP_PROVINCES_SQL,
    exploration.fips_match_counts: exploration.FIPS_MATCH_COUNTS_SQL,
    exploration.fips_key_samples: exploration.FIPS_KEY_SAMPLES_SQL,
    exploration.vaccination_name_coverage: exploration.VACCINATION_NAME_COVERAGE_SQL,
    exploration.vaccination_name_repairs: exploration.VACCINATION_NAME_REPAIRS_SQL,
    exploration.fips_repairs: exploration.FIPS_REPAIRS_SQL,
    exploration.query_log_search: exploration.QUERY_LOG_SEARCH_SQL,
    exploration.query_cost_comparison: exploration.QUERY_COST_COMPARISON_SQL,
    quality.null_counts: quality.NULL_COUNTS_SQL,
    quality.duplicate_report_keys: quality.DUPLICATE_REPORT_KEYS_SQL,
    quality.negative_case_values: quality.NEGATIVE_CASE_VALUES_SQL,
    quality.cumulative_decreases: quality.CUMULATIVE_DECREASES_SQL,
    quality.reporting_gaps: quality.REPORTING_GAPS_SQL,
    quality.quality_summary: quality.QUALITY_SUMMARY_SQL,
    quality.granularity_periods: quality.GRANULARITY_PERIODS_SQL,
    quality.double_count_days: quality.DOUBLE_COUNT_DAYS_SQL,
    quality.new_case_mismatches: quality.NEW_CASE_MISMATCHES_SQL,
    quality.source_audit: quality.SOURCE_AUDIT_SQL,
    enrichment.latest_indicators: enrichment.LATEST_INDICATORS_SQL,
    enrichment.country_indicators: enrichment.COUNTRY_INDICATORS_SQL,
    enrichment.latest_population: enrichment.LATEST_POPULATION_SQL,
    enrichment.enriched_cases_build: enrichment.ENRICHED_CASES_SQL,
    enrichment.enrichment_match_rate: enrichment.ENRICHMENT_MATCH_RATE_SQL,
    enrichment.unenriched_countries: enrichment.UNENRICHED_COUNTRIES_SQL,
    enrichment.country_outcomes: enrichment.COUNTRY_OUTCOMES_SQL,
    enrichment.outcome_features: enrichment.OUTCOME_FEATURES_SQL,
    enrichment.country_context: enrichment.COUNTRY_CONTEXT_SQL,
    enrichment.county_outcome_features: enrichment.COUNTY_OUTCOME_FEATURES_SQL,
    profiles.profile_overview: profiles.PROFILE_OVERVIEW_SQL,
    profiles.eda_report: profiles.PROFILE_OVERVIEW_SQL,
    profiles.profile_numeric: profiles.PROFILE_NUMERIC_SQL,
    profiles.profile_top_values: profiles.PROFILE_TOP_VALUES_SQL,
    profiles.profile_histograms: profiles.PROFILE_HISTOGRAMS_SQL,
    profiles.profile_alerts: profiles.PROFILE_ALERTS_SQL,
    documents.document_validation: documents.DOCUMENT_VALIDATION_SQL,
    documents.annotation_form_submit: documents.ANNOTATION_FORM_SUBMIT_SQL,
    documents.document_store_setup: documents.DOCUMENT_STORE_SETUP_SQL,
    documents.external_sources_json_roundtrip: documents.FLAT_EXTERNAL_SOURCES_SQL,
    notes.find_annotations: notes.FIND_ANNOTATIONS_SQL,
    notes.annotations_by_tag: notes.ANNOTATIONS_BY_TAG_SQL,
    notes.find_external_sources: notes.FIND_EXTERNAL_SOURCES_SQL,
    notes.annotation_labels: notes.ANNOTATION_LABELS_SQL,
    notes.annotated_cases: notes.ANNOTATED_CASES_SQL,
    notes.source_case_context: notes.SOURCE_CASE_CONTEXT_SQL,
    backfills.national_daily_stream: national.NATIONAL_DAILY_SQL,
    backfills.national_daily_change_stream: national.CORRECTED_NATIONAL_DAILY_SQL,
    backfills.waves_stream: waves.WAVES_SQL,
    backfills.enriched_cases_stream: enrichment.ENRICHED_CASES_SQL,
    backfills.quality_counters_stream: backfills.QUALITY_COUNTERS_SQL,
    backfills.latest_indicators_stream: enrichment.LATEST_INDICATORS_SQL,
    backfills.document_posts_stream: backfills.POST_DESTINATIONS_SQL,
    rebuild.full_rebuild: rebuild.FULL_REBUILD_SQL,
    backfills.national_daily_upkeep: national.CORRECTED_NATIONAL_DAILY_SQL,
    serving.stored_tables_serve: serving.CORRECTED_RESPONSES_SQL,
    notes.stored_documents_by_country: notes.DOCUMENTS_BY_COUNTRY_SQL,
    quality.source_keys_repair: quality.REPAIR_EFFECTS_SQL,
}


@pytest.fixture(params=DATA_SETS)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' queries concurrently, since small jobs leave most cores idle.

    Each dataset gets its own Spark session to avoid temp view name collisions.
    """
    data_dirs = {name: request.getfixturevalue(name) for name in DATA_SETS}
    sessions = {path: spark.newSession() for path in data_dirs.values()}
    selected_cases = [
        (item.callspec.params["query"], data_dirs[item.callspec.params["data_dir"]])
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(query, path):
        return query(sessions[path], path).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_rows(
        results[query, data_dir].result(), run_sql(data_dir, REFERENCE_SQL[query])
    )


@pytest.mark.parametrize(
    ("query", "id_column", "sql"),
    [
        (
            documents.annotation_ingest,
            "annotation_id",
            documents.POSTED_ANNOTATIONS_SQL,
        ),
        (
            documents.external_source_ingest,
            "source_id",
            documents.POSTED_EXTERNAL_SOURCES_SQL,
        ),
    ],
    ids=["annotations", "external_sources"],
)
def test_ingest_stores_valid_posts_with_unique_ids(
    spark, data_dir, query, id_column, sql
):
    stored = query(spark, data_dir).toArrow()
    assert_same_rows(stored.drop_columns(id_column), run_sql(data_dir, sql))
    assert len(set(stored[id_column].to_pylist()) - {None}) == stored.num_rows


def test_confirmed_series_is_exported_as_strict_json(spark, data_dir):
    exported = series.case_series_json_export(spark, data_dir).toArrow()
    expected = run_sql(data_dir, series.CONFIRMED_ROLLING_AVERAGE_SQL)
    assert_same_rows(exported.drop_columns("record"), expected)
    for row in exported.to_pylist():
        parsed = json.loads(row.pop("record"), parse_constant=pytest.fail)
        assert parsed == row | {"date": row["date"].isoformat()}


def test_preview_returns_up_to_100_unmodified_reports(spark, data_dir):
    preview_rows = sorted_rows(exploration.report_preview(spark, data_dir))
    source_rows = sorted_rows(run_sql(data_dir, "FROM case_reports"))
    assert len(preview_rows) == min(100, len(source_rows))
    assert Counter(preview_rows) <= Counter(source_rows)
