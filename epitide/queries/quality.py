"""Data-quality checks on the case reports."""

from pyspark.sql import DataFrame, SparkSession

from epitide.operators import quality
from epitide.plans import audit, repairs
from epitide.queries.common import (
    COUNTY_COUNTRY,
    SERIES_SQL,
    load_daily,
    reports,
    with_tables_sql,
    create_workspace,
)
from epitide.queries.exploration import (
    FIPS_REPAIRS_SQL,
    VACCINATION_NAME_COVERAGE_SQL,
    VACCINATION_NAME_REPAIRS_SQL,
)
from epitide.sources import Warehouse

_LAGGED_SERIES_SQL = f"""
    SELECT *, lag(total_cases) OVER series AS previous_total, lag(date) OVER series AS previous_date
    FROM ({SERIES_SQL}) WINDOW series AS (PARTITION BY country_region, case_type ORDER BY date)"""

_GRANULARITY_TOTALS_SQL = """
    SELECT country_region, case_type, date,
           count(*) FILTER (province_state IS NULL) AS national_rows,
           count(province_state) AS regional_rows,
           (sum(cases) FILTER (province_state IS NULL))::BIGINT AS national_cases,
           (sum(cases) FILTER (province_state IS NOT NULL))::BIGINT AS regional_cases,
           sum(cases)::BIGINT AS total_cases
    FROM case_reports
    WHERE country_region IS NOT NULL AND case_type IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

NULL_COUNTS_SQL = (
    r"""SELECT count(*) - count(COLUMNS('.*')) AS "null_\0" FROM case_reports"""
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count for each column of the case reports."""
    reports_df = reports(spark, data_dir)
    return quality.count_nulls(reports_df, reports_df.columns)


DUPLICATE_REPORT_KEYS_SQL = """
    SELECT country_region, province_state, fips, date, case_type, count(*) AS dup_count
    FROM case_reports GROUP BY ALL HAVING dup_count >= 2"""


def duplicate_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report keys that occur more than once."""
    return quality.duplicate_keys(reports(spark, data_dir))


NEGATIVE_CASE_VALUES_SQL = """
    SELECT case_type, count(*) FILTER (cases < 0) AS negative_rows,
           min(cases) AS most_negative_value
    FROM case_reports GROUP BY ALL HAVING negative_rows > 0"""


def negative_case_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and minimum of negative cumulative totals by case type."""
    return quality.summarize_negative_values(reports(spark, data_dir))


CUMULATIVE_DECREASES_SQL = f"""
    SELECT country_region, case_type, date, previous_total AS prev_day_cases,
           total_cases AS current_day_cases
    FROM ({_LAGGED_SERIES_SQL}) WHERE total_cases < previous_total"""


def cumulative_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all decreases in national cumulative totals and write the latest 50 separately."""
    return audit.report_decreases(load_daily(spark, data_dir), Warehouse.scratch(spark))


REPORTING_GAPS_SQL = f"""
    SELECT country_region, case_type, min(date) AS first_date, max(date) AS last_date,
           count(date) AS actual_reporting_days,
           last_date - first_date + 1 AS expected_reporting_days,
           sum(date - previous_date - 1)::BIGINT AS missing_days
    FROM ({_LAGGED_SERIES_SQL}) GROUP BY country_region, case_type HAVING missing_days > 0"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all national series with missing days and write the 20 worst separately."""
    return audit.report_gaps(load_daily(spark, data_dir), Warehouse.scratch(spark))


QUALITY_SUMMARY_SQL = f"""
    SELECT count(*) AS total_rows, count(DISTINCT country_region) AS distinct_countries,
           min(date) AS earliest_date, max(date) AS latest_date,
           count(*) FILTER (country_region IS NULL) AS null_country_rows,
           count(*) FILTER (cases < 0) AS negative_case_rows,
           count(*) FILTER (country_region = '{COUNTY_COUNTRY}' AND fips IS NULL)
               AS rows_missing_fips
    FROM case_reports"""


def quality_summary(
    spark: SparkSession, data_dir: str, county_country: str = COUNTY_COUNTRY
) -> DataFrame:
    """Return a single-row data-quality summary, intended to be rerun after each fix."""
    return quality.summarize_quality(reports(spark, data_dir), county_country)


GRANULARITY_PERIODS_SQL = f"""
    WITH days AS (
        SELECT country_region, date,
               CASE WHEN regional_rows = 0 THEN 'national' WHEN national_rows = 0 THEN 'regional'
                    ELSE 'mixed' END AS granularity
        FROM ({_GRANULARITY_TOTALS_SQL}) WHERE case_type = 'Confirmed'),
    islands AS (
        SELECT *, rank() OVER (PARTITION BY country_region ORDER BY date)
            - rank() OVER (PARTITION BY country_region, granularity ORDER BY date) AS island
        FROM days)
    SELECT country_region,
           rank() OVER (PARTITION BY country_region ORDER BY min(date))::INT AS period_number,
           granularity, min(date) AS first_date, max(date) AS last_date, count(*) AS reporting_days
    FROM islands GROUP BY country_region, granularity, island"""


def granularity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's periods of national, regional or mixed reporting."""
    return quality.find_granularity_periods(reports(spark, data_dir))


DOUBLE_COUNT_DAYS_SQL = f"SELECT * FROM ({_GRANULARITY_TOTALS_SQL}) WHERE least(national_rows, regional_rows) > 0"


def double_count_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily totals that may double count cases by summing national and regional rows."""
    return quality.find_double_counted_days(reports(spark, data_dir))


NEW_CASE_MISMATCHES_SQL = f"""
    SELECT country_region, case_type, date, new_cases AS reported_new_cases,
           total_cases - previous_total AS derived_new_cases,
           derived_new_cases - reported_new_cases AS discrepancy,
           (date - previous_date)::INT AS days_since_previous
    FROM ({_LAGGED_SERIES_SQL}) WHERE discrepancy <> 0"""


def new_case_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where reported new cases differ from the change in the cumulative total."""
    return quality.find_new_case_mismatches(load_daily(spark, data_dir))


_FINDINGS_SQL_BY_CHECK = {
    "total_rows": "case_reports",
    "null_country": "case_reports WHERE country_region IS NULL",
    "null_date": "case_reports WHERE date IS NULL",
    "null_case_type": "case_reports WHERE case_type IS NULL",
    "null_cases": "case_reports WHERE cases IS NULL",
    "negative_cases": "case_reports WHERE cases < 0",
    "duplicate_keys": f"({DUPLICATE_REPORT_KEYS_SQL})",
    "cumulative_decreases": f"({CUMULATIVE_DECREASES_SQL})",
    "series_with_gaps": f"({REPORTING_GAPS_SQL})",
    "fips_matches": "case_reports JOIN demographics USING (fips)",
    "unmatched_vaccination_names": f"({VACCINATION_NAME_COVERAGE_SQL}) WHERE NOT matched",
}
SOURCE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{check_name}' AS check_name, count(*) AS found FROM {findings_sql}"
    for check_name, findings_sql in _FINDINGS_SQL_BY_CHECK.items()
)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality and join-key checks, write the findings and return a count per check."""
    return audit.audit_sources(*create_workspace(spark, data_dir))


def _repaired_sql(table: str, key: str, suggestions_sql: str) -> str:
    return f"""SELECT t.* REPLACE (coalesce(suggestion, t.{key}) AS {key})
               FROM {table} t LEFT JOIN ({suggestions_sql}) s ON t.{key} = s.{key}"""


_REPAIRED_AUDIT_SQL = with_tables_sql(
    SOURCE_AUDIT_SQL,
    case_reports=_repaired_sql("case_reports", "fips", FIPS_REPAIRS_SQL),
    vaccinations=_repaired_sql(
        "vaccinations", "country_region", VACCINATION_NAME_REPAIRS_SQL
    ),
)
REPAIR_EFFECTS_SQL = f"""
    SELECT check_name, b.found AS found_before, a.found AS found_after
    FROM ({SOURCE_AUDIT_SQL}) b JOIN ({_REPAIRED_AUDIT_SQL}) a USING (check_name)"""


def source_keys_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sources with repaired country names and FIPS codes; audit them before and after."""
    return repairs.repair_sources(*create_workspace(spark, data_dir))
