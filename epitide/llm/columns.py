"""Text and array column expressions that run in near-linear time in the input length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_remove,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    zip_with,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_separators(text: Column, separators: str = WHITESPACE_CHARS) -> Column:
    """Split text on the regex character class ``separators``, dropping empty tokens."""
    return array_remove(split(text, f"[{separators}]+"), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: coalesce(combine(get(acc, i - stride), value), value)
        )

    def scan(bound_values: Column) -> Column:
        last_step = log2(greatest(size(bound_values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), bound_values, scan_step)

    return evaluate_once(values, scan)


def find_span_gaps(spans: Column, length: Column) -> Column:
    """Return the uncovered gap before each span and after the last one.

    Spans must be sorted by start. A gap has ``end < start`` if its span overlaps an earlier one.
    """
    gap_starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
    gap_ends = array_append(spans["start"], length)
    return zip_with(
        gap_starts, gap_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
