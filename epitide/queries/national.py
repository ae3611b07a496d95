"""Queries that build, correct and read the national daily table."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from epitide.model import CONFIRMED
from epitide.operators import corrections, rollup
from epitide.plans.national import build_national, lookup_series
from epitide.plans.refresh import apply_corrections
from epitide.queries.common import (
    CONFIRMED_SERIES_SQL,
    load_daily_with_codes,
    reports,
    rollup_sql,
    source,
    create_workspace,
)

NATIONAL_DAILY_SQL = rollup_sql()


def national_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reports to national daily totals and write them in a layout suited to lookups."""
    sources, warehouse = create_workspace(spark, data_dir)
    build_national(sources, warehouse)
    return warehouse.national_daily.read()


CORRECTED_REPORTS_SQL = """
    WITH versions AS (
        SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS change_id, 'report' AS op FROM case_reports
        UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (changed_at) FROM report_changes)
    SELECT * FROM versions
    QUALIFY op <> 'delete' AND change_id IS NOT DISTINCT FROM
        max(change_id) OVER (PARTITION BY country_region, province_state, fips, date, case_type)"""
CORRECTED_NATIONAL_DAILY_SQL = rollup_sql(f"({CORRECTED_REPORTS_SQL})")


def national_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national table, then incrementally merge the corrections into it."""
    sources, warehouse = create_workspace(spark, data_dir)
    sources.check("report_changes")
    build_national(sources, warehouse)
    apply_corrections(sources, warehouse, sources.read("report_changes"))
    return warehouse.national_daily.read()


NATIONAL_DAILY_CHANGESET_SQL = f"""
    SELECT coalesce(b.country_region, a.country_region) AS country_region,
           coalesce(b.case_type, a.case_type) AS case_type, coalesce(b.date, a.date) AS date,
           CASE WHEN b.present IS NULL THEN 'insert' WHEN a.present IS NULL THEN 'delete'
                ELSE 'update' END AS change_kind,
           b.iso3166_1 AS before_iso3166_1, a.iso3166_1 AS after_iso3166_1,
           b.total_cases AS before_total_cases, a.total_cases AS after_total_cases,
           b.new_cases AS before_new_cases, a.new_cases AS after_new_cases
    FROM (SELECT *, true AS present FROM ({NATIONAL_DAILY_SQL})) b
    FULL JOIN (SELECT *, true AS present FROM ({CORRECTED_NATIONAL_DAILY_SQL})) a
        ON b.country_region IS NOT DISTINCT FROM a.country_region
        AND b.case_type IS NOT DISTINCT FROM a.case_type AND b.date IS NOT DISTINCT FROM a.date
    WHERE b.present IS DISTINCT FROM a.present OR b.iso3166_1 IS DISTINCT FROM a.iso3166_1
        OR b.total_cases IS DISTINCT FROM a.total_cases
        OR b.new_cases IS DISTINCT FROM a.new_cases"""


def national_daily_changeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national daily rows that the corrections insert, update or delete."""
    changes_df = source(spark, data_dir, "report_changes")
    return corrections.compute_changeset(reports(spark, data_dir), changes_df)


CASE_SERIES_LOOKUP_SQL = f"""
    SELECT date, total_cases AS cases, new_cases FROM ({CONFIRMED_SERIES_SQL})
    WHERE country_region = 'Sant''Orèle' AND date BETWEEN '2022-12-15' AND '2023-02-28'"""


def case_series_lookup(
    spark: SparkSession,
    data_dir: str,
    country: str = "Sant'Orèle",
    case_type: str = CONFIRMED,
    start: datetime.date | None = datetime.date(2022, 12, 15),
    end: datetime.date | None = datetime.date(2023, 2, 28),
) -> DataFrame:
    """Build the national table and look up one country's time series for a date range."""
    sources, warehouse = create_workspace(spark, data_dir)
    build_national(sources, warehouse)
    return lookup_series(warehouse, country, case_type, start, end)


COUNTRY_LIST_SQL = """
    SELECT country_region, max(iso3166_1) AS iso3166_1 FROM case_reports GROUP BY ALL"""


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries in the case data with their ISO codes, sorted by name."""
    return rollup.list_countries(reports(spark, data_dir)).orderBy("country_region")


CONFIRMED_DAILY_SQL = f"""
    SELECT country_region, date, iso3166_1, total_cases AS cases, new_cases
    FROM ({NATIONAL_DAILY_SQL}) WHERE case_type = 'Confirmed'"""


def confirmed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national daily confirmed cases with country codes, as input for enrichment."""
    return rollup.filter_confirmed_daily(load_daily_with_codes(spark, data_dir))
