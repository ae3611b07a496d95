"""Column expressions for user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_replace, split, transform, when

# The lookbehind ensures each whitespace run is tried once, keeping matching linear on long runs.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def no_strings() -> Column:
    return array().cast("array<string>")


def split_tags(text: Column) -> Column:
    """Split a comma-separated list into stripped tags, preserving empty and duplicate entries."""
    return when(text != "", transform(split(text, ","), strip)).otherwise(no_strings())


def parse_count(text: Column, min_value: int, max_value: int) -> Column:
    """Parse a string of ASCII digits as an integer, returning null if invalid or out of range."""
    number = when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
    return when(number.between(min_value, max_value), number)


def equals_if_given(column: Column, value: str | None) -> Column:
    """Return an equality filter that matches all rows if ``value`` is None or empty."""
    return column == lit(value) if value else lit(True)
