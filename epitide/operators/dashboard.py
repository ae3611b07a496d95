"""Build the time series for the dashboard's infection, mortality and vaccination charts."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    date_sub,
    explode,
    inline,
    lit,
    struct,
    when,
)

from epitide.functions.dates import trailing_window
from epitide.functions.numbers import percent
from epitide.model import CONFIRMED, DEATHS, WINDOW_PARAM
from epitide.operators.rollup import filter_series_rows
from epitide.operators.series import (
    COVERAGE_COLUMN,
    aggregate_daily_coverage,
    max_for_case_type,
)

# Lookback per preset, in days from the latest date in the data. Both bounds are inclusive.
PRESET_DAYS = {"30d": 30, "90d": 90, "1y": 365}


def filter_by_date_preset(
    df: DataFrame, preset: str, end: datetime.date | None = None
) -> DataFrame:
    """Filter to a preset date range ending on ``end``, which defaults to the latest date.

    Presets that are not in ``PRESET_DAYS`` have no lower bound.
    """
    end_date = df.agg(F.max("date")).scalar() if end is None else lit(end)
    df = df.filter(col("date") <= end_date)
    if preset in PRESET_DAYS:
        df = df.filter(col("date") >= date_sub(end_date, PRESET_DAYS[preset]))
    return df


def build_dashboard_panels(daily: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return new cases, their rolling mean, fatality rate and coverage per preset, country and day.

    The rolling mean restarts in each preset, matching the chart. ``daily`` is read three
    times, so pass a materialized DataFrame.
    """
    chart_rows = _explode_presets(_build_daily_chart_rows(daily, vaccinations), daily)
    # Coverage-only days fall in a separate window partition, where the mean is null.
    rolling_window = trailing_window(
        ["country_region", "preset", "has_cases"], WINDOW_PARAM.default
    )
    confirmed = col("confirmed")
    return chart_rows.select(
        "preset",
        "country_region",
        "date",
        "new_cases",
        avg("new_cases").over(rolling_window).alias("rolling_avg_new_cases"),
        when(confirmed > 0, percent(col("deaths"), confirmed)).alias("cfr_percent"),
        COVERAGE_COLUMN,
    )


def infection_panel(daily: DataFrame, forecasts: DataFrame | None = None) -> DataFrame:
    """Return 'observed' rows with a rolling mean and the full 'forecast' per preset and country."""
    confirmed = filter_series_rows(daily, CONFIRMED).repartition("country_region")
    rolling_avg = avg("new_cases").over(
        trailing_window(["country_region", "preset"], WINDOW_PARAM.default)
    )
    observed_rows = _explode_presets(confirmed, daily).select(
        "preset",
        "country_region",
        "date",
        lit("observed").alias("kind"),
        "new_cases",
        rolling_avg.alias("rolling_avg_new_cases"),
        lit(None).cast("bigint").alias("forecast_new_cases"),
        lit(None).cast("double").alias("fit_rmse"),
    )
    if forecasts is None:
        return observed_rows
    forecast_rows = forecasts.select(
        explode(lit([*PRESET_DAYS, "all"])).alias("preset"),
        "country_region",
        "date",
        lit("forecast").alias("kind"),
        "forecast_new_cases",
        "fit_rmse",
    )
    return observed_rows.unionByName(forecast_rows, allowMissingColumns=True)


def _explode_presets(df: DataFrame, daily: DataFrame) -> DataFrame:
    """Emit each row once per ``preset`` that covers its date, using date bounds from ``daily``."""
    date_bounds = daily.agg(
        struct(F.min("date").alias("first"), F.max("date").alias("last"))
    )
    min_date = col("extent.first")
    max_date = col("extent.last")
    start_dates = {
        name: date_sub(max_date, days) for name, days in PRESET_DAYS.items()
    } | {"all": min_date}
    presets = [
        struct(lit(name).alias("preset"), start.alias("start"))
        for name, start in start_dates.items()
    ]
    return (
        df.withColumn("extent", date_bounds.scalar())
        .select("*", inline(array(*presets)))
        .filter(col("date").between(col("start"), max_date))
    )


def _build_daily_chart_rows(daily: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return one row per reporting country and date with confirmed cases or coverage."""
    country_rows = daily.filter(col("country_region").isNotNull())
    cases = country_rows.filter(col("case_type").isin(CONFIRMED, DEATHS))
    countries = country_rows.select("country_region").distinct()
    coverage = aggregate_daily_coverage(vaccinations).join(countries, "country_region")
    daily_metrics = (
        cases.unionByName(coverage, allowMissingColumns=True)
        .repartition("country_region")
        .groupBy("country_region", "date")
        .agg(
            max_for_case_type(CONFIRMED, "new_cases").alias("new_cases"),
            max_for_case_type(CONFIRMED, "total_cases").alias("confirmed"),
            max_for_case_type(DEATHS, "total_cases").alias("deaths"),
            F.max(COVERAGE_COLUMN).alias(COVERAGE_COLUMN),
            bool_or(col("case_type").eqNullSafe(CONFIRMED)).alias("has_cases"),
            bool_or(col("case_type").isNull()).alias("has_coverage"),
        )
    )
    return daily_metrics.filter(col("has_cases") | col("has_coverage"))
