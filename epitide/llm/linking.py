"""Link similar members within arbitrarily large groups while keeping task size bounded.

A group that fits in one block is compared locally. A larger group is hash-partitioned into blocks,
with the same few pivots replicated to each. Members connected to the same pivot need no direct
comparison, so a large cluster of near duplicates takes linear work. Only the remaining members are
then compared across blocks, so no link is lost. Tasks emit one row per member, not per pair.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from epitide import files
from epitide.llm.batches import find_run_boundaries

SimilarityFn = Callable[[pa.Array], np.ndarray]

_NUM_PIVOTS = 4


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    similarity_fn: SimilarityFn,
    block_size: int,
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as the groups' similar pairs.

    Args:
        members: ``group`` and ``node``, both long, and the node's ``weight`` of at least 1.
        payloads: ``node`` and the ``payload`` used to compare it.
        similarity_fn: Maps an array of payloads to a symmetric boolean similarity matrix.
        block_size: Target total weight per block.
    """
    node = col("node")
    pivot_exprs = (
        F.min(when(_hash_bucket(_NUM_PIVOTS, "pivot") == bucket, node))
        for bucket in range(_NUM_PIVOTS)
    )
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_size).alias("blocks"),
        array(*pivot_exprs).alias("pivots"),
    )
    large_groups = files.materialize(
        group_stats.filter(col("blocks") > 1), "large-groups"
    )
    is_split = col("blocks").isNotNull()
    is_pivot = coalesce(array_contains("pivots", node), lit(False))
    own_block = array(coalesce(_hash_bucket(col("blocks"), "block"), lit(0)))
    tiles = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(own_block)
    tile_members = members.join(large_groups, "group", "left").select(
        *members.columns,
        is_split.alias("is_split"),
        is_pivot.alias("leads"),
        explode(tiles).alias("tile"),
    )
    block_edges = files.materialize(
        _link_tiles(tile_members, payloads, similarity_fn), "block-links"
    )

    edges = block_edges.select("node", "root")
    if large_groups.isEmpty():
        return edges
    cross_block_edges = _link_tiles(
        _build_remaining_tiles(block_edges.filter("is_split"), block_size),
        payloads,
        similarity_fn,
    )
    return edges.union(cross_block_edges.select("node", "root"))


def _hash_bucket(num_buckets: Column | int, salt: str) -> Column:
    return pmod(xxhash64("node", lit(salt)), lit(num_buckets))


def _build_remaining_tiles(block_edges: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of members outside a group's largest component (core) with all other blocks."""
    component_sizes = block_edges.groupBy("group", "root").count()
    largest_components = component_sizes.groupBy("group").agg(
        max_by("root", struct("count", "root")).alias("core")
    )
    flagged_members = (
        block_edges.join(files.materialize(largest_components, "cores"), "group")
        .groupBy("group", "node")
        .agg(
            F.max(col("root") == col("core")).alias("leads"),
            F.max("weight").alias("weight"),
        )
    )
    flagged_members = files.materialize(flagged_members, "sides")

    in_core = col("leads")
    num_outer_blocks = col("outer")
    num_core_blocks = col("inner")
    block_counts = flagged_members.groupBy("group").agg(
        ceil(F.sum(when(~in_core, col("weight"))) / block_size).alias("outer"),
        ceil(F.sum(when(in_core, col("weight"))) / block_size).alias("inner"),
    )
    own_block = when(
        in_core, num_outer_blocks + _hash_bucket(num_core_blocks, "tile")
    ).otherwise(_hash_bucket(num_outer_blocks, "tile"))
    partner_blocks = sequence(
        lit(0),
        when(in_core, num_outer_blocks).otherwise(num_outer_blocks + num_core_blocks)
        - 1,
    )
    tile_id = least(own_block, "partner") * (
        num_outer_blocks + num_core_blocks
    ) + greatest(own_block, "partner")
    return (
        flagged_members.join(
            files.materialize(block_counts.filter(num_outer_blocks > 0), "blocks"),
            "group",
        )
        .withColumn("partner", explode(array_remove(partner_blocks, own_block)))
        .select("group", "node", "leads", tile_id.alias("tile"))
    )


def _link_tiles(
    tile_members: DataFrame, payloads: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Add the ``root`` of each row's connected component within its tile.

    The root is the component's smallest node, with priority given to nodes flagged ``leads``.
    """

    def assign_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            nodes, payload = batch["node"].to_numpy(), batch["payload"]
            roots = [
                nodes[start:end][
                    _find_component_roots(similarity_fn(payload[start:end]))
                ]
                for start, end in pairwise(_find_tile_boundaries(batch))
            ]
            yield batch.drop_columns("payload").append_column(
                "root", pa.array(np.concat(roots))
            )

    with_payloads = tile_members.join(payloads, "node").select(
        *tile_members.columns, "payload"
    )
    sorted_members = with_payloads.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", desc("leads"), "node"
    )
    return sorted_members.mapInArrow(
        assign_roots, f"{tile_members.schema.toNullable().toDDL()}, root long"
    )


def _find_tile_boundaries(batch: pa.RecordBatch) -> list[int]:
    return find_run_boundaries(
        batch["group"].to_numpy(), batch["tile"].to_numpy()
    ).tolist()


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_boundaries(batch)[-2]
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given an adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
