"""Bulk date range lookups on daily series that avoid joining every range to every day.

Each series is packed into one row of arrays, with one element per reported day. A range joins to
that single row, locates its dates by binary search, and computes totals from prefix sums.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    date_sub,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from epitide.functions.dates import cumulative_window
from epitide.operators.joins import salted_join


def pack_series(
    daily: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Pack each series into one row of arrays. Input rows must be unique per key and date.

    Each column in ``values`` becomes an array in date order, and each expression in ``sums``
    becomes a prefix sum array that starts with 0.
    """
    entry = struct(
        col("date").alias("_date"),
        *values,
        *(
            F.sum(zeroifnull(expr)).over(cumulative_window(keys)).alias(name)
            for name, expr in sums.items()
        ),
    )
    entries = col("entries")
    return (
        daily.select(*keys, entry.alias("entry"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select(
            *keys,
            entries["_date"].alias("_dates"),
            *(entries[name].alias(name) for name in values),
            *(concat(array(lit(0)), entries[name]).alias(name) for name in sums),
        )
    )


def locate_ranges(
    ranges: DataFrame, packed_series: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join date ranges to their packed series and locate them in the arrays.

    ``start`` and ``end`` are inclusive, and null means unbounded. Adds the range's offset as
    ``rows_before`` and its length as ``rows_within``, which is 0 if no series matches.
    """
    start, end = col("start"), col("end")
    start_offset = when(
        start.isNotNull(), _count_rows_through(date_sub(start, 1))
    ).otherwise(0)
    series_length = array_size("_dates")
    end_offset = when(end.isNotNull(), _count_rows_through(end)).otherwise(
        series_length
    )
    return (
        salted_join(ranges, packed_series, keys, how)
        .withColumn("rows_before", start_offset)
        .withColumn("rows_within", greatest(end_offset - col("rows_before"), lit(0)))
    )


def slice_range(values: str) -> Column:
    """Slice a packed array to the located range."""
    return F.slice(values, col("rows_before") + 1, col("rows_within"))


def sum_range(prefix_sums: str) -> Column:
    """Compute the total over the located range from a prefix sum array."""
    offset = col("rows_before")
    return get(prefix_sums, offset + col("rows_within")) - get(prefix_sums, offset)


def get_window_prefix_sums(prefix_sums: str, window_size: Column) -> Column:
    """Return the prefix sums ``after`` each row in the range and ``before`` its trailing window.
    Windows are truncated at the start of the range."""
    offset = col("rows_before")
    length = col("rows_within")
    lagged_sums = concat(
        array_repeat(get(prefix_sums, offset), window_size - 1),
        slice_range(prefix_sums),
    )
    return arrays_zip(
        F.slice(prefix_sums, offset + 2, length).alias("after"),
        F.slice(lagged_sums, 1, length).alias("before"),
    )


def _count_rows_through(cutoff_date: Column) -> Column:
    """Count the packed dates on or before ``cutoff_date`` using a bitwise binary search."""

    def advance_search(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(get("_dates", candidate - 1) <= cutoff_date, candidate).otherwise(
            acc
        )

    highest_bit = ceil(log2(greatest(array_size("_dates"), lit(1)))).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), advance_search)
