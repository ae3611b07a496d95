"""Join helpers for nullable and skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from epitide.session import get_parallelism

_SHARDS_PER_TASK = 8
_MIN_ROWS_PER_SHARD = 256

_SCREEN_WORDS = 2**20
_SCREEN_BITS_PER_KEY = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys_df``, joining on all its columns."""
    return null_safe_join(rows, keys_df, keys_df.columns, "left_semi")


def null_safe_anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``, joining on all its columns."""
    return null_safe_join(rows, keys_df, keys_df.columns, "left_anti")


def flag_bloom_matches(
    rows: DataFrame, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column marking possible matches in ``keys_df``, without shuffling ``rows``.

    Each key sets a few bits in one word of a broadcast Bloom filter with a fixed maximum size.
    Rows with equal keys get the same flag. More keys cause more false positives but never false
    negatives, so an exact join must follow and the filter size affects only performance.
    """
    key_hash = _digest(rows, keys_df, keys_df.columns)
    word_index = pmod("_digest", lit(_SCREEN_WORDS))
    shifted_hashes = (
        shiftright("_digest", 32 + 6 * i) for i in range(_SCREEN_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bit_masks = (
        call_function("shiftleft", one, shifted.bitwiseAND(63).cast("int"))
        for shifted in shifted_hashes
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    keys_by_word = keys_df.withColumn("_digest", key_hash).groupBy(
        word_index.alias("_word")
    )
    bloom_filter = broadcast(keys_by_word.agg(bit_or(key_mask).alias("_bits")))
    probed = rows.withColumn("_digest", key_hash).join(
        bloom_filter, word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.select(*rows.columns, might_match.alias(flag_column))


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows flagged by ``flag_bloom_matches``, which may include false positives."""
    return (
        flag_bloom_matches(rows, keys_df, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Column | str, how: str
) -> DataFrame:
    """Join rows that are expensive to count to a lookup that was just aggregated by the join key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small. Otherwise it splits skewed
    partitions, but only if both sides are shuffled for the join, so the lookup is rebalanced to
    discard its existing partitioning.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def salted_join(
    skewed: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left join, salting each hot key in ``skewed`` into similarly sized shards.

    AQE splits partitions by input bytes, so it misses keys whose small rows each fan out to a
    whole series. Here each hot key gets shards in proportion to its row count, and only its
    ``lookup`` rows are replicated. The salt is a row hash, so task retries are deterministic.
    """
    key_hash = _digest(skewed, lookup, keys)
    row_count = col("count")
    key_counts = skewed.groupBy(key_hash.alias("_key")).count()
    target_shards = _SHARDS_PER_TASK * get_parallelism(skewed.sparkSession)
    rows_per_shard = key_counts.agg(F.sum(row_count) / target_shards).scalar()
    shards_per_key = ceil(
        row_count / greatest(rows_per_shard, lit(_MIN_ROWS_PER_SHARD))
    ).alias("_shards")
    # Safe to broadcast: the number of hot keys is bounded by cluster parallelism, not data size.
    hot_keys = broadcast(
        key_counts.select("_key", shards_per_key).filter(col("_shards") > 1)
    )
    shard_count = coalesce("_shards", lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_shard_counts = rows.join(hot_keys, key_hash == col("_key"), "left")
        return with_shard_counts.select(*rows.columns, salt.alias("_shard"))

    salted = add_salt(skewed, pmod(xxhash64(*skewed.columns), shard_count))
    replicated = add_salt(lookup, explode(sequence(lit(0), shard_count - 1)))
    # Force a sort-merge join: broadcasting either side could leave all of a key's shards in one task.
    return salted.join(replicated.hint("merge"), [*keys, "_shard"], how).drop("_shard")


def _digest(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys. Types must match on both sides because the hash is type-dependent."""
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"both sides must have the same types for {', '.join(keys)}")
    return xxhash64(*keys)
