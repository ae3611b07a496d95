"""Exact quantiles of columns too large for one task.

Spark's ``percentile`` collects all distinct values in a single task. This module range-partitions
them into blocks, uses the block sizes to locate the target ranks, and sorts only those blocks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
)

from epitide.files import materialize


def compute_exact_quantiles(
    counts: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per ``key`` with a column for each named quantile, interpolated linearly.

    ``counts`` must contain the key column, a finite ``value`` and its ``frequency``.
    """
    # Range boundaries are sampled, so materialize the blocks to keep their assignment stable.
    values = materialize(
        counts.select(key, "value", "frequency")
        .repartitionByRange(key, "value")
        .withColumn("block", spark_partition_id()),
        "ranked-values",
    )
    target_ranks = _locate_quantile_ranks(values, key, quantiles)
    rank_in_block = col("rank_in_block")
    first_rank = col("first_rank")
    block_window = Window.partitionBy(key, "block").orderBy("value")
    quantile_bounds = (
        values.join(target_ranks, [key, "block"], "left_semi")
        .withColumn("first_rank", _exclusive_running_sum("frequency", block_window))
        .join(target_ranks, [key, "block"])
        .filter(
            (rank_in_block >= first_rank)
            & (rank_in_block < first_rank + col("frequency"))
        )
    )

    def interpolate_quantile(name: str) -> Column:
        matches_name = col("name") == name
        low = F.min(when(matches_name, col("value")))
        high = F.max(when(matches_name, col("value")))
        return (low + (high - low) * F.max(when(matches_name, col("weight")))).alias(
            name
        )

    return quantile_bounds.groupBy(key).agg(*map(interpolate_quantile, quantiles))


def _locate_quantile_ranks(
    values: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Find the block and zero-based in-block rank of each quantile's lower and upper bound."""
    key_window = Window.partitionBy(key)
    blocks = (
        values.groupBy(key, "block")
        .agg(F.sum("frequency").alias("size"))
        .withColumn(
            "block_rank", _exclusive_running_sum("size", key_window.orderBy("block"))
        )
        .withColumn("last_rank", F.sum("size").over(key_window) - 1)
    )
    quantile_map = map_from_arrays(lit([*quantiles]), lit([*quantiles.values()]))
    fractional_rank = col("last_rank") * col("fraction")
    rank_in_block = col("rank") - col("block_rank")
    return (
        blocks.select("*", explode(quantile_map).alias("name", "fraction"))
        .withColumn(
            "rank", explode(array(floor(fractional_rank), ceil(fractional_rank)))
        )
        .filter((rank_in_block >= 0) & (rank_in_block < col("size")))
        .select(
            key,
            "block",
            "name",
            rank_in_block.alias("rank_in_block"),
            (fractional_rank % 1).alias("weight"),
        )
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - col(column)
