"""Forecast new confirmed cases with one weekly-seasonal Holt-Winters model per area.

Spark fills date gaps and collects each series into one row, bounded by the number of calendar
days. Tasks fit their series in small blocks, so memory does not grow with the number of areas.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    lit,
    pandas_udf,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from epitide.functions import holt_winters
from epitide.functions.holt_winters import SEASONAL_PERIOD
from epitide.model import COUNTRY_KEY, HORIZON_PARAM
from epitide.operators.series import fill_date_gaps

MIN_REPORTED_DAYS = 2 * SEASONAL_PERIOD
FIT_COLUMNS = ("alpha", "beta", "gamma", "fit_rmse")

_SERIES_PER_BLOCK = 48
_MIN_SERIES_PER_TASK = 16


class SmoothingWeights(NamedTuple):
    """Holt-Winters smoothing weights. The trend update is ``alpha * beta`` times the one-step error."""

    alpha: float = 0.3
    beta: float = 0.1
    gamma: float = 0.2


def build_histories(daily: DataFrame, area: Sequence[str] = COUNTRY_KEY) -> DataFrame:
    """Return one row per area with arrays of gap-filled daily ``counts`` and ``reported`` flags."""
    sorted_days = sort_array(collect_list(struct("date", "new_cases", "reported")))
    return (
        fill_date_gaps(daily, area)
        .groupBy(*area)
        .agg(
            F.max("date").alias("last_date"),
            count_if("reported").alias("reported_days"),
            sorted_days.alias("days"),
        )
        .select("*", col("days.new_cases").alias("counts"), "days.reported")
        .drop("days")
    )


def find_short_histories(
    histories: DataFrame, area: Sequence[str] = COUNTRY_KEY
) -> DataFrame:
    """Return the areas from ``build_histories`` with too few reported days to forecast."""
    short_histories = histories.where(col("reported_days") < MIN_REPORTED_DAYS)
    return short_histories.select(*area, "reported_days", "last_date")


def forecast_cases(
    histories: DataFrame,
    horizon: int = HORIZON_PARAM.default,
    area: Sequence[str] = COUNTRY_KEY,
    weights: SmoothingWeights | None = None,
) -> DataFrame:
    """Forecast each sufficiently long series from ``build_histories`` past its own last date.

    Weights are fitted per area unless provided; providing them is much cheaper. As in
    ``backtest``, the series are counted first, so pass a materialized DataFrame.
    """
    HORIZON_PARAM.check(horizon)
    return _forecast_horizon(histories, horizon, weights).select(
        *area, "date", "forecast_new_cases", *FIT_COLUMNS
    )


def backtest(
    histories: DataFrame,
    holdout: int = HORIZON_PARAM.default,
    area: Sequence[str] = COUNTRY_KEY,
) -> DataFrame:
    """Forecast each area's holdout period, alongside actuals and a seasonal naive baseline."""
    HORIZON_PARAM.check(holdout)
    training_days = size("counts") - holdout
    reported = F.filter(
        F.slice("reported", 1, greatest(training_days, lit(0))), lambda flag: flag
    )
    training = histories.where(training_days > 0).select(
        *area,
        date_sub("last_date", holdout).alias("last_date"),
        size(reported).alias("reported_days"),
        F.slice("counts", 1, training_days).alias("counts"),
        F.slice("counts", -holdout - SEASONAL_PERIOD, SEASONAL_PERIOD).alias(
            "last_week"
        ),
        F.slice("counts", -holdout, holdout).alias("held_out"),
    )
    actual = get("held_out", "step")
    return _forecast_horizon(training, holdout, None).select(
        *area,
        "date",
        actual.alias("actual_new_cases"),
        get("last_week", col("step") % SEASONAL_PERIOD).alias("naive_new_cases"),
        "forecast_new_cases",
        F.abs(col("forecast_new_cases") - actual).alias("abs_error"),
        *FIT_COLUMNS,
    )


def compute_backtest_errors(
    backtest_results: DataFrame, area: Sequence[str] = COUNTRY_KEY
) -> DataFrame:
    """Compute mean absolute errors per area from ``backtest`` output. A ``relative_error`` below 1
    means the model beat the seasonal naive baseline; it is null if the baseline error is zero.
    """
    naive_error = F.abs(col("naive_new_cases") - col("actual_new_cases"))
    errors = backtest_results.groupBy(*area).agg(
        avg("abs_error").alias("forecast_error"), avg(naive_error).alias("naive_error")
    )
    return errors.withColumn(
        "relative_error", try_divide("forecast_error", "naive_error")
    )


def fit_tasks(series_count: int) -> int:
    """Return the number of tasks to use for model fitting.

    Series are small but CPU-intensive, so parallelism depends on their count, not their size.
    Tasks and series per task both grow with its square root, so neither gets too large.
    """
    return max(
        math.ceil(series_count / max(math.isqrt(series_count), _MIN_SERIES_PER_TASK)), 1
    )


def _forecast_horizon(
    histories: DataFrame, horizon: int, weights: SmoothingWeights | None
) -> DataFrame:
    eligible = histories.where(col("reported_days") >= MIN_REPORTED_DAYS)
    repartitioned = eligible.repartition(fit_tasks(eligible.count()))
    fitted = repartitioned.withColumn("fit", _fit(col("counts"), horizon, weights))
    steps = fitted.withColumn("step", explode(sequence(lit(0), lit(horizon - 1))))
    predicted_cases = bround(greatest(get("fit.path", "step"), lit(0.0))).cast("bigint")
    return steps.select(
        "*",
        "fit.*",
        date_add("last_date", col("step") + 1).alias("date"),
        predicted_cases.alias("forecast_new_cases"),
    )


def _fit(counts: Column, horizon: int, weights: SmoothingWeights | None) -> Column:
    if weights is not None and not all(0 <= weight <= 1 for weight in weights):
        raise ValueError(f"weights must be from 0 to 1: {weights!r}")
    fixed_weights = None if weights is None else tuple(weights)

    @pandas_udf(
        "path array<double>, alpha double, beta double, gamma double, fit_rmse double"
    )
    def fit(batch: pd.Series) -> pd.DataFrame:
        forecasts = np.empty((len(batch), horizon))
        fit_stats = np.empty((len(batch), len(FIT_COLUMNS)))
        indices_by_length = np.argsort([len(history) for history in batch])
        for start in range(0, len(batch), _SERIES_PER_BLOCK):
            block = indices_by_length[start : start + _SERIES_PER_BLOCK]
            forecasts[block], model_weights, rmse = holt_winters.forecast(
                [*batch.iloc[block]], horizon, fixed_weights
            )
            fit_stats[block] = np.column_stack([model_weights, rmse])
        return pd.DataFrame(fit_stats, columns=FIT_COLUMNS).assign(path=list(forecasts))

    return fit(counts)
