"""Numeric column expressions. Ratios return null instead of raising on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, try_divide, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Use before taking a maximum, as Spark sorts NaN above all numbers."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator * 100.0, denominator)


def per_100k(count: Column, population: Column) -> Column:
    return try_divide(count * 100_000.0, population)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return an integer ratio as a percentage, rounded half away from zero to two decimals.

    Uses decimal division because a double cannot represent midpoints such as 1.005 exactly.
    """
    quotient = try_divide(
        numerator.cast("decimal(19, 0)") * 100, denominator.cast("decimal(19, 0)")
    )
    return F.round(quotient, 2).cast("double")
