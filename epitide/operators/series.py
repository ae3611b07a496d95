"""Daily time series and their derived metrics.

``daily`` is the national table, or any DataFrame with the schema returned by
``rollup.aggregate_daily_totals``. Window frames are row-based rather than date-based: missing
dates are skipped, and a row with a null count still counts toward the window size.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from epitide.functions.dates import (
    date_ordered_window,
    trailing_window,
    is_in_date_range,
)
from epitide.functions.numbers import nan_to_null, percent, rounded_percent
from epitide.functions.text import equals_if_given
from epitide.model import (
    CONFIRMED,
    COUNTRY_KEY,
    DEATHS,
    NATIONAL_KEY,
    SERIES_KEY,
    WINDOW_PARAM,
)
from epitide.operators.ranking import top_n_per_group
from epitide.operators.rollup import filter_series_rows

COVERAGE_COLUMN = "people_fully_vaccinated_per_hundred"


def max_for_case_type(case_type: str, col_name: str) -> Column:
    """Return the maximum of a column over a group's rows with the given case type."""
    return F.max(when(col("case_type") == case_type, col(col_name)))


def get_case_series(
    daily: DataFrame,
    country: str,
    case_type: str = CONFIRMED,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Return one country's daily cases within an inclusive date range, sorted by date."""
    filtered = daily.filter(
        (col("country_region") == lit(country))
        & (col("case_type") == lit(case_type))
        & is_in_date_range(col("date"), start, end)
    )
    # Sort the series in a single partition; orderBy would scan twice to sample its range bounds.
    ordered = filtered.repartition(*SERIES_KEY).sortWithinPartitions("date")
    return ordered.select("date", col("total_cases").alias("cases"), "new_cases")


def get_vaccination_series(
    vaccinations: DataFrame,
    country: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Return published coverage by date for one or all countries, replacing NaN with null."""
    country_col = col("country_region")
    filtered = vaccinations.filter(
        country_col.isNotNull()
        & equals_if_given(country_col, country)
        & is_in_date_range(col("date"), start, end)
    )
    return filtered.select(
        country_col, "date", nan_to_null(col(COVERAGE_COLUMN)).alias(COVERAGE_COLUMN)
    )


def aggregate_daily_coverage(vaccinations: DataFrame) -> DataFrame:
    """Return the maximum published vaccination coverage per country and date."""
    grouped = get_vaccination_series(vaccinations).groupBy("country_region", "date")
    return grouped.agg(F.max(COVERAGE_COLUMN).alias(COVERAGE_COLUMN))


def rolling_average(
    daily: DataFrame,
    window: int = WINDOW_PARAM.default,
    country: str | None = None,
    case_type: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Compute the trailing average of reported new cases, excluding rows before ``start``."""
    WINDOW_PARAM.check(window)
    filtered = filter_series_rows(daily, case_type).filter(
        equals_if_given(col("country_region"), country)
        & is_in_date_range(col("date"), start, end)
    )
    return filtered.select(
        *NATIONAL_KEY,
        col("total_cases").alias("cases"),
        "new_cases",
        avg("new_cases")
        .over(trailing_window(SERIES_KEY, window))
        .alias("rolling_avg_new_cases"),
    )


def previous_total() -> Column:
    """Return the cumulative total on the series' previous reported date."""
    return lag("total_cases").over(date_ordered_window(SERIES_KEY))


def derive_new_cases(
    daily: DataFrame, window: int = WINDOW_PARAM.default, case_type: str | None = None
) -> DataFrame:
    """Derive new cases by differencing the cumulative total, and add their trailing average.

    The derived values differ from the reported daily counts whenever a region skips a day.
    """
    WINDOW_PARAM.check(window)
    deltas = filter_series_rows(daily, case_type).select(
        *NATIONAL_KEY,
        col("total_cases").alias("cumulative_cases"),
        (col("total_cases") - previous_total()).alias("new_cases"),
    )
    rolling_avg = avg("new_cases").over(trailing_window(SERIES_KEY, window))
    return deltas.withColumn(f"new_cases_{window}day_avg", rolling_avg)


def get_latest_rows(
    series: DataFrame, n: int = 30, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest ``n`` rows of each series."""
    return top_n_per_group(series, keys, [desc("date")], n).select(*series.columns)


def compute_monthly_growth(daily: DataFrame) -> DataFrame:
    """Compute each month's maximum confirmed total and growth over the previous month with data."""
    monthly_totals = (
        filter_series_rows(daily, CONFIRMED)
        .repartition("country_region")
        .groupBy("country_region", trunc("date", "month").alias("month"))
        .agg(F.max("total_cases").alias("cumulative_cases"))
    )
    current_cases = col("cumulative_cases")
    lagged_cases = lag(current_cases).over(
        Window.partitionBy("country_region").orderBy("month")
    )
    prev_month_cases = col("prev_month_cases")
    return monthly_totals.withColumn("prev_month_cases", lagged_cases).withColumn(
        "mom_growth_pct",
        rounded_percent(current_cases - prev_month_cases, prev_month_cases),
    )


def compute_fatality_rates(
    daily: DataFrame,
    country: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Compute deaths per 100 confirmed cases for dates with a deaths row and confirmed > 0."""
    filtered = filter_series_rows(daily).filter(
        col("case_type").isin(CONFIRMED, DEATHS)
        & equals_if_given(col("country_region"), country)
        & is_in_date_range(col("date"), start, end)
    )
    daily_totals = filtered.groupBy("country_region", "date").agg(
        max_for_case_type(CONFIRMED, "total_cases").alias("confirmed"),
        max_for_case_type(DEATHS, "total_cases").alias("deaths"),
        bool_or(col("case_type") == DEATHS).alias("has_deaths"),
    )
    return (
        daily_totals.filter(col("has_deaths") & (col("confirmed") > 0))
        .drop("has_deaths")
        .withColumn("cfr_percent", percent(col("deaths"), col("confirmed")))
    )


def fill_date_gaps(daily: DataFrame, area: Sequence[str] = COUNTRY_KEY) -> DataFrame:
    """Return new confirmed cases for every date from an area's first report to its last.

    Negative, null and missing counts become 0. Each row is exploded into the dates up to the
    next report, which avoids joining a calendar table.
    """
    days_to_next = coalesce(
        datediff(lead("date").over(date_ordered_window(area)), "date"), lit(1)
    )
    exploded = (
        filter_series_rows(daily, CONFIRMED, area)
        .withColumn("days_to_next", days_to_next)
        .withColumn("offset", explode(sequence(lit(0), col("days_to_next") - 1)))
    )
    is_reported = col("offset") == 0
    has_new_cases = is_reported & (col("new_cases") > 0)
    return exploded.select(
        *area,
        date_add("date", "offset").alias("date"),
        when(has_new_cases, col("new_cases")).otherwise(0).alias("new_cases"),
        is_reported.alias("reported"),
    )
