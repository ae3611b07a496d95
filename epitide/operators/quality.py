"""Data quality checks for missing, duplicate, invalid and inconsistent reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    isnull,
    lag,
    lit,
    when,
    xxhash64,
)

from epitide.functions.dates import date_ordered_window, cumulative_window
from epitide.model import CONFIRMED, COUNTRY_KEY, NATIONAL_KEY, REPORT_KEY, SERIES_KEY
from epitide.operators.joins import apply_bloom_filter
from epitide.operators.ranking import top_n
from epitide.operators.rollup import filter_series_rows
from epitide.operators.series import previous_total
from epitide.session import get_parallelism

_KEYS_PER_TASK = 1_000_000

# Maps each counter column to the SQL predicate for the reports it counts.
_COUNTER_CONDITIONS = {
    "null_date_rows": "date IS NULL",
    "null_case_type_rows": "case_type IS NULL",
    "null_cases_rows": "cases IS NULL",
    "rows_missing_fips": "fips IS NULL",
    "negative_case_rows": "cases < 0",
}


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the null count of each column, as ``null_<column>``."""
    return df.agg(*(count_if(isnull(name)).alias(f"null_{name}") for name in columns))


def quality_counters(
    reports: DataFrame, area: Sequence[str] = COUNTRY_KEY
) -> DataFrame:
    """Compute the row count, date range and data quality counters per area."""
    return reports.groupBy(*area).agg(
        count("*").alias("total_rows"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in _COUNTER_CONDITIONS.items()
        ),
    )


def combine_counters(
    counters: DataFrame, area: Sequence[str] = COUNTRY_KEY
) -> DataFrame:
    """Merge counters computed over disjoint sets of reports into one row per area."""
    return counters.groupBy(*area).agg(
        F.sum("total_rows").alias("total_rows"),
        F.min("earliest_date").alias("earliest_date"),
        F.max("latest_date").alias("latest_date"),
        *(F.sum(name).alias(name) for name in _COUNTER_CONDITIONS),
    )


def summarize_quality(reports: DataFrame, county_country: str) -> DataFrame:
    """Return a one-row data quality summary. FIPS codes are required only in ``county_country``."""
    country = col("country_region")
    is_missing_fips = (country == lit(county_country)) & col("fips").isNull()
    return reports.agg(
        count("*").alias("total_rows"),
        count_distinct(country).alias("distinct_countries"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        count_if(country.isNull()).alias("null_country_rows"),
        count_if(col("cases") < 0).alias("negative_case_rows"),
        count_if(is_missing_fips).alias("rows_missing_fips"),
    )


def duplicate_keys(
    reports: DataFrame,
    keys: Sequence[str] = REPORT_KEY,
    row_count: int | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Find duplicate keys, which cause double counting in national totals.

    Keys are wide and nearly unique, and a task may buffer its entire shuffle output, so the first
    pass counts only key hashes. Full keys are then counted where the hash may be duplicated,
    which keeps the result exact despite hash collisions.

    Passing ``row_count``, which determines the partition count, saves one scan. Passing ``among``,
    a set of candidate keys that must include every duplicate, saves another.
    """
    row_count = reports.count() if row_count is None else row_count
    num_partitions = max(
        get_parallelism(reports.sparkSession), -(-row_count // _KEYS_PER_TASK)
    )
    if among is None:
        hashed_keys = reports.select(*keys, xxhash64(*keys).alias("_hash"))
        candidates = apply_bloom_filter(
            hashed_keys,
            _count_duplicates(hashed_keys, ["_hash"], num_partitions).select("_hash"),
        )
    else:
        candidates = apply_bloom_filter(reports, among.select(*keys))
    return _count_duplicates(candidates, keys, num_partitions)


def _count_duplicates(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return duplicate keys with their row counts.

    Repartitions first because map-side aggregation would hold a whole input split in memory.
    """
    repartitioned = df.select(*keys).repartition(num_partitions, *keys)
    counts = repartitioned.groupBy(*keys).agg(count("*").alias("dup_count"))
    return counts.filter(col("dup_count") > 1)


def filter_negative_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(col("cases") < 0)


def summarize_negative_values(reports: DataFrame) -> DataFrame:
    """Return the count and minimum of negative cumulative totals per case type."""
    return (
        filter_negative_reports(reports)
        .groupBy("case_type")
        .agg(
            count("*").alias("negative_rows"),
            F.min("cases").alias("most_negative_value"),
        )
    )


def find_cumulative_decreases(daily: DataFrame) -> DataFrame:
    """Find days when a national cumulative total decreased, which indicates a revision."""
    with_previous_total = filter_series_rows(daily).select(
        *NATIONAL_KEY,
        previous_total().alias("prev_day_cases"),
        col("total_cases").alias("current_day_cases"),
    )
    return with_previous_total.filter(col("current_day_cases") < col("prev_day_cases"))


def newest_decreases(decreases: DataFrame, n: int = 50) -> DataFrame:
    return top_n(decreases, [desc("date"), *SERIES_KEY], n)


def find_reporting_gaps(daily: DataFrame) -> DataFrame:
    """Find national series with missing dates between their first and last report."""
    date_ranges = (
        filter_series_rows(daily)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("actual_reporting_days"),
        )
    )
    expected_days = datediff("last_date", "first_date").cast("bigint") + 1
    missing_days = expected_days - col("actual_reporting_days")
    gaps = date_ranges.filter(missing_days > 0)
    return gaps.withColumns(
        {"expected_reporting_days": expected_days, "missing_days": missing_days}
    )


def worst_gaps(gaps: DataFrame, n: int = 20) -> DataFrame:
    return top_n(gaps, [desc("missing_days"), *SERIES_KEY], n)


def find_new_case_mismatches(daily: DataFrame) -> DataFrame:
    """Find days when reported new cases differ from the change in the cumulative total."""
    daily_changes = filter_series_rows(daily).select(
        *NATIONAL_KEY,
        col("new_cases").alias("reported_new_cases"),
        (col("total_cases") - previous_total()).alias("derived_new_cases"),
        datediff("date", lag("date").over(date_ordered_window(SERIES_KEY))).alias(
            "days_since_previous"
        ),
    )
    reported = col("reported_new_cases")
    derived = col("derived_new_cases")
    discrepancy = (derived - reported).alias("discrepancy")
    return daily_changes.filter(derived != reported).select(
        *NATIONAL_KEY, reported, derived, discrepancy, "days_since_previous"
    )


def find_double_counted_days(reports: DataFrame) -> DataFrame:
    """Find national totals that include both country-level and regional reports."""
    return _aggregate_by_granularity(reports).filter(
        (col("national_rows") > 0) & (col("regional_rows") > 0)
    )


def find_granularity_periods(reports: DataFrame) -> DataFrame:
    """Split each country's confirmed-case reporting into national, regional and mixed periods."""
    granularity = (
        when(col("regional_rows") == 0, "national")
        .when(col("national_rows") == 0, "regional")
        .otherwise("mixed")
    )
    is_new_period = (
        ~lag("granularity")
        .over(date_ordered_window(COUNTRY_KEY))
        .eqNullSafe(col("granularity"))
    )
    daily_granularity = (
        _aggregate_by_granularity(reports, CONFIRMED)
        .withColumn("granularity", granularity)
        .withColumn("switches", is_new_period)
        .withColumn(
            "period_number",
            count_if("switches").over(cumulative_window(COUNTRY_KEY)).cast("int"),
        )
    )
    return daily_granularity.groupBy(
        "country_region", "period_number", "granularity"
    ).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("reporting_days"),
    )


def _aggregate_by_granularity(
    reports: DataFrame, case_type: str | None = None
) -> DataFrame:
    is_national = col("province_state").isNull()
    return (
        filter_series_rows(reports, case_type)
        .groupBy(*NATIONAL_KEY)
        .agg(
            count_if(is_national).alias("national_rows"),
            count_if(~is_national).alias("regional_rows"),
            F.sum(when(is_national, col("cases"))).alias("national_cases"),
            F.sum(when(~is_national, col("cases"))).alias("regional_cases"),
            F.sum("cases").alias("total_cases"),
        )
    )
