"""Hamming-distance similarity join using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is a sequence of b-bit symbols, and the distance between two is the number of positions
where they differ. Signatures are split into enough chunks that, by the pigeonhole principle, any
pair within the radius has a chunk with at most ``chunk_errors`` mismatches. Each chunk is indexed
once per combination of mismatch positions, with those masked, so every such pair shares a key.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    overlay,
    substring,
    xxhash64,
)

from epitide import files
from epitide.llm.linking import link_within_groups
from epitide.session import get_parallelism


@dataclass(frozen=True)
class HammingIndex:
    """Finds signatures of length ``symbols`` within Hamming distance ``radius`` of each other.

    Increasing ``chunk_errors`` produces more keys, but longer ones with fewer false positives.
    """

    symbols: int
    radius: int
    symbol_bits: int = 16
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.symbol_bits not in (8, 16, 32):
            raise ValueError(f"symbol_bits must be 8, 16 or 32: {self.symbol_bits!r}")
        if self.symbols // self.chunks <= self.chunk_errors:
            raise ValueError(
                f"{self.symbols} symbols are too few for a radius of {self.radius}"
            )

    @property
    def chunks(self) -> int:
        return self.radius // (self.chunk_errors + 1) + 1

    @property
    def symbol_type(self) -> np.dtype:
        return np.dtype(f"<u{self.symbol_bits // 8}")

    def within_radius(self, signatures: pa.Array) -> np.ndarray:
        symbols = np.frombuffer(b"".join(signatures.to_pylist()), self.symbol_type)
        symbols = symbols.reshape(-1, self.symbols)
        return (symbols[:, None] != symbols).sum(axis=2, dtype=np.uint16) <= self.radius


def explode_index_keys(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Explode each row into one row per index ``key`` of its binary ``signature``."""
    symbol_bytes = index.symbol_type.itemsize
    probes = [
        f"array({chunk[0]}, {', '.join(map(str, (len(chunk), *masked_positions)))})"
        for chunk in np.array_split(np.arange(index.symbols), index.chunks)
        for masked_positions in combinations(range(len(chunk)), index.chunk_errors)
    ]
    probe = col("probe")
    chunk = substring("signature", probe[0] * symbol_bytes + 1, probe[1] * symbol_bytes)
    for mask_index in range(index.chunk_errors):
        chunk = overlay(
            chunk, lit(bytes(symbol_bytes)), probe[2 + mask_index] * symbol_bytes + 1
        )
    exploded = signatures.withColumn(
        "probe", explode(expr(f"array({', '.join(probes)})"))
    )
    return exploded.select(*signatures.columns, xxhash64(probe, chunk).alias("key"))


def find_hamming_edges(
    signatures: DataFrame, index: HammingIndex, block_size: int
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting all nodes with signatures within the radius.

    Keys are shuffled without their signatures. Most buckets are singletons and are dropped first,
    and buckets with identical members are deduplicated to one key. A large cluster of
    near-duplicates produces many overlapping buckets, so buckets with the same minimum member
    hash are merged into one comparison group of distinct nodes.
    """
    # Each small signature explodes into many keys, so partitions must not be coalesced by size.
    repartitioned = signatures.repartition(
        get_parallelism(signatures.sparkSession), "node"
    )
    deduplicated = repartitioned.select("node", "signature").distinct()
    keys = explode_index_keys(
        deduplicated.withColumn("mark", xxhash64("node", "signature")), index
    )
    buckets = (
        keys.groupBy("key")
        .agg(
            count("*").alias("size"),
            bit_xor("mark").alias("owners"),
            F.min("mark").alias("group"),
        )
        .filter(col("size") > 1)
        .groupBy("size", "owners", "group")
        .agg(F.min("key").alias("key"))
    )
    # Without the hint, Spark estimates the keys' size from the signatures and may broadcast them.
    candidates = keys.join(buckets.hint("shuffle_hash"), "key")
    members = (
        candidates.select("group", "node").distinct().withColumn("weight", lit(1.0))
    )
    payloads = signatures.select("node", col("signature").alias("payload"))
    members = files.materialize(members, "buckets")
    return link_within_groups(members, payloads, index.within_radius, block_size)
