"""Aggregate regional reports to one row per area, case type and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from epitide.model import CONFIRMED, COUNTRY_KEY, NATIONAL_KEY
from epitide.operators.ranking import top_n_per_group


def _report_sums() -> list[Column]:
    return [F.sum("cases").alias("total_cases"), F.sum("difference").alias("new_cases")]


def aggregate_daily_totals(
    reports: DataFrame, area: Sequence[str] = COUNTRY_KEY
) -> DataFrame:
    """Sum cumulative totals and daily counts per area, case type and date.

    All reports are included, even duplicates and national rows that overlap regional ones. Null
    keys form their own groups. Partial aggregation runs before the shuffle, so each task emits
    only one row per group, even for a large area.
    """
    return reports.groupBy(*area, "case_type", "date").agg(*_report_sums())


def aggregate_national_partials(
    reports: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Compute daily totals split by country code and ``extra_keys``, for ``combine_national``.

    Spark needs a sort aggregate to take the maximum of a string. Grouping by the code first
    keeps the raw rows in a hash aggregate, so only these partial sums have to be sorted.
    """
    return reports.groupBy(*NATIONAL_KEY, "iso3166_1", *extra_keys).agg(*_report_sums())


def combine_national(parts: DataFrame, keys: Sequence[str] = NATIONAL_KEY) -> DataFrame:
    """Merge partial national aggregates into one row per key."""
    return parts.groupBy(*keys).agg(
        F.max("iso3166_1").alias("iso3166_1"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("new_cases").alias("new_cases"),
    )


def national_daily(reports: DataFrame) -> DataFrame:
    """Build the national table: daily totals with each group's maximum country code."""
    # The partial aggregates are nearly unique, so sorting before the shuffle would gain nothing.
    # Partitioning by date as well spreads out null-country rows and suits the vaccinations join.
    return combine_national(
        aggregate_national_partials(reports).repartition(*COUNTRY_KEY, "date")
    )


def filter_series_rows(
    daily: DataFrame, case_type: str | None = None, area: Sequence[str] = COUNTRY_KEY
) -> DataFrame:
    """Drop rows with a null area key, case type or date, and optionally filter by case type."""
    filtered = (
        daily if case_type is None else daily.filter(col("case_type") == case_type)
    )
    for key in (*area, "case_type", "date"):
        filtered = filtered.filter(col(key).isNotNull())
    return filtered


def filter_confirmed_daily(daily: DataFrame) -> DataFrame:
    """Return the national table's confirmed-case rows, including those with null keys."""
    return daily.filter(col("case_type") == CONFIRMED).select(
        "country_region",
        "date",
        "iso3166_1",
        col("total_cases").alias("cases"),
        "new_cases",
    )


def list_countries(df: DataFrame) -> DataFrame:
    """Return each country in the reports or national table with its maximum country code."""
    country_codes = df.select("country_region", "iso3166_1").distinct()
    return top_n_per_group(country_codes, COUNTRY_KEY, [desc("iso3166_1")], 1).drop(
        "position"
    )
