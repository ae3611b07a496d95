"""Suggest repairs for join keys that fail to match only because of formatting differences.

All jobs match keys exactly. The suggestions are for manual review or for applying to a copy.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    regexp_replace,
    when,
    zeroifnull,
)

from epitide.operators.joins import flag_bloom_matches, lookup_join


def suggest_name_repairs(vaccinations: DataFrame, reports: DataFrame) -> DataFrame:
    """Return unmatched vaccination country names, suggesting the name in ``reports`` that differs
    only in case, accents or whitespace."""

    def normalize_name(name: Column) -> Column:
        return collate(regexp_replace(name, r"(?U)\s", ""), "UNICODE_CI_AI")

    return _suggest_repairs(vaccinations, reports, "country_region", normalize_name)


def suggest_fips_repairs(
    reports: DataFrame, demographics: DataFrame, counted_in: str | None = None
) -> DataFrame:
    """Return unmatched FIPS codes, suggesting the census code that differs only in numeric
    formatting: leading zeros or a trailing '.0'.

    For pre-aggregated input, ``counted_in`` names the column holding each row's report count.
    """

    def normalize_fips(code: Column) -> Column:
        return regexp_replace(code, r"\A0+|\.0\z", "")

    return _suggest_repairs(reports, demographics, "fips", normalize_fips, counted_in)


def apply_repairs(df: DataFrame, repairs: DataFrame, key: str) -> DataFrame:
    """Replace each key that has a ``suggestion``, leaving other rows unchanged.

    Rows that cannot match a suggestion skip the shuffle, since most may share a null key. The
    rest use a shuffle hash join, so no task has to buffer its rows for sorting.
    """
    suggestions = repairs.filter(col("suggestion").isNotNull()).select(
        key, "suggestion"
    )
    flagged = flag_bloom_matches(df, suggestions.select(key), "_candidate")
    is_candidate = col("_candidate") & col(key).isNotNull()
    joined = flagged.filter(is_candidate).join(
        suggestions.hint("shuffle_hash"), key, "left"
    )
    repaired = joined.withColumn(key, coalesce("suggestion", key)).select(*df.columns)
    return flagged.filter(~is_candidate).select(*df.columns).union(repaired)


def expand_with_original_keys(
    repaired: DataFrame, repairs: DataFrame, key: str
) -> DataFrame:
    """Append a copy of each row for every other key it may have had before ``apply_repairs``."""
    reverse_mapping = repairs.select(
        col("suggestion").alias(key), col(key).alias("_original")
    )
    with_original_keys = repaired.join(reverse_mapping, key).withColumn(
        key, col("_original")
    )
    return repaired.union(with_original_keys.select(*repaired.columns))


def _suggest_repairs(
    df: DataFrame,
    reference: DataFrame,
    key: str,
    normalize: Callable[[Column], Column],
    counted_in: str | None = None,
) -> DataFrame:
    """Return the keys missing from ``reference``, with their row counts.

    ``suggestion`` is set only when exactly one reference key matches after normalization.
    """
    normalized_key = normalize(col(key)).alias("loose")
    reference_keys = reference.select(key).filter(col(key).isNotNull()).distinct()
    candidates = reference_keys.groupBy(normalized_key).agg(
        count("*").alias("candidates"), F.min(key).alias("first")
    )
    row_count = count("*") if counted_in is None else F.sum(counted_in)
    unmatched_keys = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(row_count.alias("lost_rows"))
        .join(reference_keys, key, "left_anti")
    )
    return lookup_join(
        unmatched_keys.select("*", normalized_key), candidates, "loose", "left"
    ).select(
        key,
        "lost_rows",
        zeroifnull("candidates").alias("candidates"),
        when(col("candidates") == 1, col("first")).alias("suggestion"),
    )
