"""Single-pass approximate profiling for tables too large for exact value counts.

Each task emits a fixed-size sketch, regardless of row count or cardinality. Sketches are merged
in two stages so that no single task has to read every other task's sketch.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

_MERGE_GROUPS = 1024


def estimate_distinct_counts(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute exact row and null counts and a HyperLogLog distinct count per column.

    The standard error is ``1.04 / sqrt(2 ** precision_bits)``, 0.8% by default.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash values first: the sketch ignores empty strings and supports only a few types.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return _sketch_with_count(col_name, hll_sketch_agg(hashed, precision_bits))

    def summarize_column(col_name: str) -> Column:
        return struct(
            lit(col_name).alias("column_name"),
            _sum_or_zero("_rows").alias("row_count"),
            (_sum_or_zero("_rows") - _sum_or_zero(f"{col_name}.count")).alias(
                "missing_count"
            ),
            hll_sketch_estimate(hll_union_agg(f"{col_name}.sketch")).alias(
                "distinct_estimate"
            ),
        )

    partial_sketches = _aggregate_partial_sketches(df, map(build_sketch, df.columns))
    return partial_sketches.agg(
        array(*map(summarize_column, df.columns)).alias("all")
    ).select(inline("all"))


def estimate_quantiles(
    df: DataFrame,
    group_key: str,
    columns: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    sketch_size: int = 8000,
) -> DataFrame:
    """Estimate percentiles of integer columns per group using KLL sketches.

    Each estimate's normalized rank error is below ``3 / sketch_size`` with 99% confidence.
    """
    probabilities = lit([percentile / 100 for percentile in percentiles])

    def summarize_column(col_name: str) -> Column:
        merged_sketch = kll_merge_agg_bigint(f"{col_name}.sketch", sketch_size)
        value_count = _sum_or_zero(f"{col_name}.count")
        return struct(
            lit(col_name).alias("column_name"),
            value_count.alias("value_count"),
            when(
                value_count > 0,
                kll_sketch_get_quantile_bigint(merged_sketch, probabilities),
            ).alias("estimate"),
        )

    sketches = (
        _sketch_with_count(col_name, kll_sketch_agg_bigint(col_name, sketch_size))
        for col_name in columns
    )
    percentile_estimates = arrays_zip(
        lit(list(percentiles)).alias("percent"), "estimate"
    )
    return (
        _aggregate_partial_sketches(df, sketches, group_key)
        .groupBy(group_key)
        .agg(array(*map(summarize_column, columns)).alias("all"))
        .select(group_key, inline("all"))
        .select(group_key, "column_name", "value_count", inline(percentile_estimates))
        .select(group_key, "column_name", "percent", "value_count", "estimate")
    )


def estimate_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find each string column's values with a relative frequency of at least ``min_support``.

    There are no false negatives, no value below ``min_support / 2`` is returned, and the count
    error is at most ``min_support / 10`` of the row count.
    """
    if not 0.001 <= min_support <= 1:
        raise ValueError(f"min_share must be from 0.001 to 1: {min_support!r}")
    top_k = lit(math.ceil(2 / min_support))
    max_items_tracked = lit(math.ceil(40 / min_support))
    string_cols = [
        col_name for col_name, data_type in df.dtypes if data_type == "string"
    ]

    def build_sketch(col_name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", col(col_name), max_items_tracked
        ).alias(col_name)

    def summarize_column(col_name: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", col(col_name), max_items_tracked
        )
        top_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
        return struct(lit(col_name).alias("column_name"), top_items.alias("items"))

    # Spark cannot merge zero sketches. Group by a constant so that empty input yields no groups.
    candidates = (
        _aggregate_partial_sketches(df, map(build_sketch, string_cols))
        .groupBy(lit(True))
        .agg(
            _sum_or_zero("_rows").alias("row_count"),
            array(*map(summarize_column, string_cols)).alias("all"),
        )
        .select("row_count", inline("all"))
        .select("row_count", "column_name", inline("items"))
    )
    is_frequent = col("count") >= col("row_count") * (0.75 * min_support)
    return candidates.filter(col("item").isNotNull() & is_frequent).select(
        "column_name",
        col("item").alias("text_value"),
        col("count").alias("frequency_estimate"),
    )


def _aggregate_partial_sketches(
    df: DataFrame, sketches: Iterable[Column], *keys: str
) -> DataFrame:
    """Compute the first-stage row count and merged sketches for each group of input partitions."""
    bucketed = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
    return bucketed.groupBy("_group", *keys).agg(count("*").alias("_rows"), *sketches)


def _sketch_with_count(col_name: str, sketch: Column) -> Column:
    return struct(count(col_name).alias("count"), sketch.alias("sketch")).alias(
        col_name
    )


def _sum_or_zero(count_col: str) -> Column:
    return zeroifnull(F.sum(count_col))
