"""Date expressions and date-ordered window specs."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import lit, when

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, or return null. A plain cast would also accept '2020'."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_in_date_range(
    date_col: Column, start: datetime.date | None, end: datetime.date | None
) -> Column:
    """Check that a date is non-null and within the inclusive bounds; None means unbounded."""
    in_range = date_col.isNotNull()
    if start is not None:
        in_range &= date_col >= lit(start)
    if end is not None:
        in_range &= date_col <= lit(end)
    return in_range


def date_ordered_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the given keys and ordered by date.

    Use it on data already aggregated to one row per day, so that partition size is bounded by
    the number of days regardless of how many reports an area sent.
    """
    return Window.partitionBy(*partition_keys).orderBy("date")


def trailing_window(partition_keys: Sequence[str], num_rows: int) -> WindowSpec:
    """Return a window over the current row and the preceding ``num_rows - 1`` rows."""
    return date_ordered_window(partition_keys).rowsBetween(
        1 - num_rows, Window.currentRow
    )


def cumulative_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window from the first row of the partition through the current row."""
    return date_ordered_window(partition_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
