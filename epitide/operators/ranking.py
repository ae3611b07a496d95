"""Global and per-group top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with their row number in ``position``.

    Each task emits only its local top ``n``, and the limit is applied before the window, so the
    unpartitioned window that Spark warns about processes at most ``n`` rows.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``position``.

    Spark applies the limit on both sides of the shuffle, so a large group is never fully sorted
    in a single task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_columns = [name for name in df.columns if name not in keys]
    return df.select(*keys, position.alias("position"), *non_key_columns).filter(
        col("position") <= n
    )
