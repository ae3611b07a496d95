"""Batch queries for dashboard panels and API responses."""

from pyspark.sql import DataFrame, SparkSession

from epitide.files import materialize
from epitide.operators import dashboard, requests
from epitide.plans import serving
from epitide.plans.national import build_national
from epitide.plans.refresh import apply_corrections
from epitide.queries.common import (
    CONFIRMED_SERIES_SQL,
    COVERAGE_SQL,
    DAILY_COVERAGE_SQL,
    SERIES_SQL,
    load_daily,
    parse_day_sql,
    rollup_sql,
    source,
    trailing_week_sql,
    with_tables_sql,
    create_workspace,
)
from epitide.queries.national import CORRECTED_REPORTS_SQL
from epitide.queries.series import FATALITY_RATE_SERIES_SQL

DASHBOARD_PANELS_SQL = f"""
    WITH presets AS (
        SELECT unnest(['30d', '90d', '1y', 'all']) AS preset, max(date) AS last_day,
               unnest([max(date) - 30, max(date) - 90, max(date) - 365, min(date)]) AS first_day
        FROM case_reports),
    infections AS (
        SELECT preset, country_region, date, new_cases,
               avg(new_cases) OVER {trailing_week_sql("preset, country_region")}
                   AS rolling_avg_new_cases
        FROM ({CONFIRMED_SERIES_SQL}) JOIN presets ON date BETWEEN first_day AND last_day),
    coverage AS (
        SELECT * FROM ({DAILY_COVERAGE_SQL}) JOIN presets ON date BETWEEN first_day AND last_day
        WHERE country_region IN (SELECT country_region FROM case_reports)),
    days AS (SELECT * FROM infections FULL JOIN coverage USING (preset, country_region, date))
    SELECT preset, country_region, date, new_cases, rolling_avg_new_cases, cfr_percent,
           people_fully_vaccinated_per_hundred
    FROM days LEFT JOIN ({FATALITY_RATE_SERIES_SQL}) USING (country_region, date)"""


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return infection, mortality and vaccination chart data for each country and date preset."""
    vaccinations_df = source(spark, data_dir, "vaccinations")
    return dashboard.build_dashboard_panels(
        materialize(load_daily(spark, data_dir), "daily"), vaccinations_df
    )


DATE_PRESET_SQL = f"""
    SELECT * EXCLUDE (iso3166_1) FROM ({rollup_sql()})
    WHERE date >= (SELECT max(date) - 90 FROM case_reports)"""


def date_preset(spark: SparkSession, data_dir: str, preset: str = "90d") -> DataFrame:
    """Return daily totals for all countries and case types within the preset's date range."""
    return dashboard.filter_by_date_preset(load_daily(spark, data_dir), preset)


_READ_REQUESTS_SQL = f"""
    SELECT request_id, endpoint, country AS country_region,
           coalesce(case_type, 'Confirmed') AS case_type,
           {parse_day_sql("coalesce(start_date, '0001-01-01')")} AS first_day,
           {parse_day_sql("coalesce(end_date, '9999-12-31')")} AS last_day,
           CASE WHEN endpoint <> 'rolling_average' OR window_size IS NULL THEN 7
                WHEN regexp_full_match(window_size, '0*([1-9]|[12][0-9]|30)')
                THEN try_cast(window_size AS INT) END AS width,
           country IS NOT NULL AND first_day IS NOT NULL AND last_day IS NOT NULL
               AND width IS NOT NULL AS valid
    FROM api_requests WHERE endpoint IN ('cases', 'rolling_average', 'vaccinations')"""

CASE_REQUESTS_ANSWER_SQL = f"""
    SELECT request_id, date, total_cases AS cases, new_cases,
           CASE WHEN endpoint = 'rolling_average' THEN avg(new_cases) OVER (
               PARTITION BY request_id ORDER BY date ROWS width - 1 PRECEDING) END
               AS rolling_avg_new_cases
    FROM ({_READ_REQUESTS_SQL}) JOIN ({SERIES_SQL}) USING (country_region, case_type)
    WHERE valid AND endpoint <> 'vaccinations' AND date BETWEEN first_day AND last_day"""


def case_requests_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rows for all case series and rolling average requests."""
    requests_df = source(spark, data_dir, "api_requests")
    return requests.answer_case_requests(requests_df, load_daily(spark, data_dir))


VACCINATION_REQUESTS_ANSWER_SQL = f"""
    SELECT request_id, date, coverage AS people_fully_vaccinated_per_hundred
    FROM ({_READ_REQUESTS_SQL}) JOIN ({COVERAGE_SQL}) USING (country_region)
    WHERE valid AND endpoint = 'vaccinations' AND date BETWEEN first_day AND last_day"""


def vaccination_requests_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rows for all vaccination coverage requests."""
    requests_df = source(spark, data_dir, "api_requests")
    return requests.answer_vaccination_requests(
        requests_df, source(spark, data_dir, "vaccinations")
    )


READ_REQUEST_STATUS_SQL = f"""
    WITH answered AS (
        SELECT request_id, count(*) AS n FROM ({CASE_REQUESTS_ANSWER_SQL}) GROUP BY ALL
        UNION ALL
        SELECT request_id, count(*) FROM ({VACCINATION_REQUESTS_ANSWER_SQL}) GROUP BY ALL)
    SELECT request_id, endpoint,
           CASE WHEN NOT valid THEN 'invalid' WHEN n > 0 THEN 'ok' ELSE 'not_found' END AS status,
           CASE WHEN valid THEN coalesce(n, 0) END AS result_rows
    FROM ({_READ_REQUESTS_SQL}) LEFT JOIN answered USING (request_id)"""


def read_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series request's status (invalid, not_found or ok) and result row count."""
    requests_df = source(spark, data_dir, "api_requests")
    vaccinations_df = source(spark, data_dir, "vaccinations")
    return requests.compute_request_status(
        requests_df, load_daily(spark, data_dir), vaccinations_df
    )


CORRECTED_RESPONSES_SQL = with_tables_sql(
    f"""
    SELECT * EXCLUDE (result_rows) FROM ({READ_REQUEST_STATUS_SQL}) LEFT JOIN (
        FROM ({CASE_REQUESTS_ANSWER_SQL}) UNION ALL BY NAME FROM ({VACCINATION_REQUESTS_ANSWER_SQL})
    ) USING (request_id)""",
    case_reports=CORRECTED_REPORTS_SQL,
)


def stored_tables_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and correct the national table, then serve read requests without the raw reports."""
    sources, warehouse = create_workspace(spark, data_dir)
    sources.check("report_changes", "api_requests", "vaccinations")
    build_national(sources, warehouse)
    apply_corrections(sources, warehouse, sources.read("report_changes"))
    return serving.build_serving_tables(
        sources.read("api_requests"), sources.read("vaccinations"), warehouse
    )


OBSERVED_INFECTIONS_SQL = f"""
    SELECT preset, country_region, date, new_cases, rolling_avg_new_cases
    FROM ({DASHBOARD_PANELS_SQL}) SEMI JOIN ({CONFIRMED_SERIES_SQL}) USING (country_region, date)"""


def infection_forecast_panel(
    spark: SparkSession, data_dir: str, with_forecast: bool = True
) -> DataFrame:
    """Return infection chart data for each country and preset, with an optional 14-day forecast."""
    sources, warehouse = create_workspace(spark, data_dir)
    build_national(sources, warehouse)
    return serving.build_infection_panel(warehouse, with_forecast)
