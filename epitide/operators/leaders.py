"""Top-N country rankings. Ties are broken by country name in ascending order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from epitide.functions.numbers import rounded_percent
from epitide.model import CONFIRMED, SERIES_KEY
from epitide.operators.ranking import top_n, top_n_per_group
from epitide.operators.rollup import filter_series_rows
from epitide.operators.series import derive_new_cases, compute_fatality_rates


def filter_to_latest_date(df: DataFrame) -> DataFrame:
    """Return the rows for the latest date across all countries and case types.

    Spark pushes the date filter down to the Parquet scan, which skips row groups for other dates.
    """
    return df.filter(col("date") == df.agg(F.max("date")).scalar())


def get_top_countries(daily: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` countries by total confirmed cases on the latest date."""
    totals = filter_series_rows(filter_to_latest_date(daily), CONFIRMED).select(
        "country_region", col("total_cases").alias("total_confirmed")
    )
    return top_n(totals, [desc("total_confirmed"), "country_region"], n)


def get_top_fatality_rates(daily: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` countries by fatality rate (to two decimals) on the latest date."""
    rates = compute_fatality_rates(filter_to_latest_date(daily)).select(
        "country_region",
        "confirmed",
        "deaths",
        rounded_percent(col("deaths"), col("confirmed")).alias(
            "case_fatality_rate_pct"
        ),
    )
    return top_n(rates, [desc("case_fatality_rate_pct"), "country_region"], n)


def get_top_peak_days(daily: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` countries by peak new cases, each with its earliest peak date.

    New cases are the difference between consecutive confirmed totals.
    """
    new_cases = derive_new_cases(daily, case_type=CONFIRMED).filter(
        col("new_cases").isNotNull()
    )
    peaks = top_n_per_group(
        new_cases, SERIES_KEY, [desc("new_cases"), "date"], 1
    ).select(
        "country_region",
        col("date").alias("peak_date"),
        col("new_cases").alias("peak_new_cases"),
    )
    return top_n(peaks, [desc("peak_new_cases"), "country_region"], n)
