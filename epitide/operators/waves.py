"""Detect epidemic waves: a sustained rise in smoothed new cases followed by a sustained fall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lead,
    row_number,
    try_divide,
    when,
)

from epitide.functions.dates import (
    date_ordered_window,
    cumulative_window,
    trailing_window,
)
from epitide.model import CONFIRMED, COUNTRY_KEY, WINDOW_PARAM
from epitide.operators.ranking import top_n_per_group
from epitide.operators.rollup import filter_series_rows

_UP, _FLAT, _DOWN = 1, 0, -1


def trend_flags(
    daily: DataFrame,
    area: Sequence[str] = COUNTRY_KEY,
    window: int = WINDOW_PARAM.default,
    lag: int = 3,
) -> DataFrame:
    """Smooth new confirmed cases and flag rises and falls relative to ``lag`` rows earlier.

    A lag of several rows keeps one noisy day from breaking a trend. Rolling averages are compared
    by integer cross-multiplication, so rounding errors cannot create or hide a tie.
    """
    WINDOW_PARAM.check(window)
    if lag < 1:
        raise ValueError(f"lag must be positive: {lag!r}")
    rolling_sums = filter_series_rows(daily, CONFIRMED, area).select(
        *area,
        "date",
        "new_cases",
        F.sum("new_cases").over(trailing_window(area, window)).alias("total"),
        count("new_cases").over(trailing_window(area, window)).alias("days"),
    )
    current_scaled = col("total") * F.lag("days", lag).over(date_ordered_window(area))
    lagged_scaled = F.lag("total", lag).over(date_ordered_window(area)) * col("days")
    return rolling_sums.withColumn("change", current_scaled - lagged_scaled).select(
        *area,
        "date",
        "new_cases",
        try_divide("total", "days").alias("smoothed_new_cases"),
        (col("change") > 0).alias("is_up"),
        (col("change") < 0).alias("is_down"),
    )


def detect_waves(
    trends: DataFrame,
    area: Sequence[str] = COUNTRY_KEY,
    min_up: int = 3,
    min_down: int = 3,
) -> DataFrame:
    """Match one anchor row, at least ``min_up`` rising rows and at least ``min_down`` falling rows.

    Matches are found in date order and never overlap. The peak is the maximum smoothed value in
    the match, including the anchor. All steps share a single shuffle by area.
    """
    if min(min_up, min_down) < 1:
        raise ValueError("min_up and min_down must be positive")
    date_window = date_ordered_window(area)
    candidates = _find_wave_candidates(
        _group_trend_runs(trends, area), area, min_up, min_down
    )
    is_adjacent = F.lag("run").over(date_window).eqNullSafe(col("run") - 2)

    # A rise of exactly min_up rows takes its anchor from the preceding fall, which is available
    # only if that candidate did not match. In a chain of such candidates, every other one matches.
    depends_on_previous = is_adjacent & (col("length") == min_up)
    chained = candidates.withColumn(
        "chain_start", when(~depends_on_previous, col("run"))
    )
    chain_offset = col("run") - F.max("chain_start").over(cumulative_window(area))
    waves = chained.withColumn("matches", chain_offset % 4 == 0).filter("matches")

    rise_includes_anchor = col("own_anchor")
    peak = greatest(
        "highest", "fall_highest", when(~rise_includes_anchor, col("value_before"))
    )
    return waves.withColumn("own_anchor", is_adjacent | (col("run") == 1)).select(
        *area,
        row_number().over(date_window).alias("wave_number"),
        when(rise_includes_anchor, col("second_date"))
        .otherwise(col("date"))
        .alias("wave_start"),
        col("last_date").alias("peak_date"),
        col("fall_last_date").alias("wave_end"),
        F.round(peak).cast("bigint").alias("peak_smoothed_new_cases"),
    )


def get_top_waves(
    waves: DataFrame, n: int = 10, area: Sequence[str] = COUNTRY_KEY
) -> DataFrame:
    """Return the top ``n`` waves per area by peak value, breaking ties by earliest wave."""
    return top_n_per_group(
        waves, area, [desc("peak_smoothed_new_cases"), "wave_number"], n
    )


def _group_trend_runs(trends: DataFrame, area: Sequence[str]) -> DataFrame:
    """Group consecutive rows with the same direction into numbered runs; ``date`` is the run's start."""
    date_window = date_ordered_window(area)
    direction = when(col("is_up"), _UP).when(col("is_down"), _DOWN).otherwise(_FLAT)
    with_boundaries = trends.withColumn("direction", direction).withColumns(
        {
            "opens_run": ~F.lag("direction")
            .over(date_window)
            .eqNullSafe(col("direction")),
            "previous_value": F.lag("smoothed_new_cases").over(date_window),
            "next_date": lead("date").over(date_window),
        }
    )
    with_run_ids = with_boundaries.withColumn(
        "run", count_if("opens_run").over(cumulative_window(area))
    )
    return with_run_ids.groupBy(*area, "run", "direction").agg(
        count("*").alias("length"),
        F.min("date").alias("date"),
        F.min("next_date").alias("second_date"),
        F.max("date").alias("last_date"),
        F.max("smoothed_new_cases").alias("highest"),
        F.max(when(col("opens_run"), col("previous_value"))).alias("value_before"),
    )


def _find_wave_candidates(
    runs: DataFrame, area: Sequence[str], min_up: int, min_down: int
) -> DataFrame:
    """Find rising runs directly followed by a falling run, where both meet their minimum length."""
    next_run_cols = {
        f"fall_{col_name}": lead(col_name).over(date_ordered_window(area))
        for col_name in ("direction", "length", "last_date", "highest")
    }
    anchor_row_count = (col("run") == 1).cast("int")
    return runs.withColumns(next_run_cols).filter(
        (col("direction") == _UP)
        & (col("length") - anchor_row_count >= min_up)
        & (col("fall_direction") == _DOWN)
        & (col("fall_length") >= min_down)
    )
