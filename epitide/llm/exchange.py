"""Learn word classes with exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

The items being clustered are units with integer ids. Each pass reassigns half of the units, each
to the class that maximizes the corpus likelihood under a class bigram model. Units are sharded
round-robin. Class assignments are stored as one row per shard, and each pass joins them to the
bigram counts, stored as one row per shard pair. Only class bigram counts are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, sequence, transform, when

from epitide import files
from epitide.llm.batches import hash_ngrams, find_run_boundaries

BIGRAM_COUNTS_SCHEMA = "shard long, places binary, followers binary, counts binary"

_UNITS_PER_SHARD = 2**16
_SHARD_BIGRAMS = 1_500_000
_UNITS_PER_BATCH = 512


def pack_uints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers in the smallest dtype that fits, followed by its byte width."""
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
    return downcast.tobytes() + bytes([downcast.itemsize])


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data[:-1], f"u{data[-1]}")


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(unpack, column)], dtype=np.int64)


def _pack_rows_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group by key and return one row per group, with each column's values packed as binary."""
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    bounds = find_run_boundaries(keys[order])
    groups = [order[start:end] for start, end in pairwise(bounds)]
    packed = {
        field: [pack_uints(values[group]) for group in groups]
        for field, values in columns.items()
    }
    return pa.record_batch({name: keys[order[bounds[:-1]]], **packed})


@dataclass(frozen=True)
class Sharding:
    """Maps unit u to offset ``u // shards`` in shard ``u % shards``. Affects performance only."""

    units: int
    shards: int

    @classmethod
    def fitting(cls, n_units: int, n_bigrams: int) -> "Sharding":
        return cls(
            n_units,
            math.ceil(max(n_units / _UNITS_PER_SHARD, n_bigrams / _SHARD_BIGRAMS, 1)),
        )

    def members(self, shard: int) -> np.ndarray:
        return np.arange(shard, self.units, self.shards)

    def tally(
        self, units: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch:
        """Count bigrams, given as indices into ``units``, and return ``BIGRAM_COUNTS_SCHEMA`` rows."""
        pairs, counts = np.unique(
            left.astype(np.int64) * len(units) + right, return_counts=True
        )
        left_units = units[pairs // len(units)]
        right_units = units[pairs % len(units)]
        offsets, shards = np.divmod(left_units, self.shards)
        return _pack_rows_by_key(
            "shard", shards, places=offsets, followers=right_units, counts=counts
        )


def run_exchange_clustering(
    tiles: DataFrame, sharding: Sharding, classes: int, passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``class`` of each ``unit`` and the class bigram counts.

    ``tiles`` is the materialized output of ``build_bigram_tiles``. Class 0 is reserved for unit 0,
    the text boundary. Units are reassigned in parallel and their moves can conflict, so the
    assignment with the highest likelihood across all passes is returned.
    """
    assignment = files.materialize(
        _init_class_assignments(tiles.sparkSession, sharding, classes), "classes"
    )
    history = []
    for pass_index in range(passes + 1):
        parity = pass_index % 2 if pass_index < passes else None
        contexts = _count_class_contexts(tiles, assignment, sharding, classes, parity)
        with files.materialized(contexts, "contexts") as stored_contexts:
            transitions = _collect_class_bigrams(stored_contexts, classes)
            history.append((assignment, transitions))
            if parity is not None:
                assignment = files.materialize(
                    _reassign_classes(stored_contexts, transitions), "classes"
                )
    assignment, transitions = max(history, key=lambda state: log_likelihood(state[1]))
    exploded = assignment.select("shard", posexplode("classes").alias("place", "class"))
    unit = col("place").cast("long") * sharding.shards + col("shard")
    return exploded.select(unit.alias("unit"), "class"), transitions


def build_bigram_tiles(partial_counts: DataFrame, sharding: Sharding) -> DataFrame:
    """Sum bigram ``counts`` into one row per shard pair.

    ``places`` holds the left units' offsets in ``shard``, and ``neighbours`` holds the right
    units' offsets in the ``other`` shard.
    """

    def sum_counts(rows: pa.Table) -> pa.Table:
        pairs = _unpack_all(rows["followers"]) * _UNITS_PER_SHARD + _unpack_all(
            rows["places"]
        )
        order = np.argsort(pairs)
        starts = find_run_boundaries(pairs[order])[:-1]
        counts = np.add.reduceat(_unpack_all(rows["counts"])[order], starts)
        right_units, left_offsets = np.divmod(pairs[order[starts]], _UNITS_PER_SHARD)
        right_offsets, right_shards = np.divmod(right_units, sharding.shards)
        tiles = _pack_rows_by_key(
            "other",
            right_shards,
            places=left_offsets,
            neighbours=right_offsets,
            counts=counts,
        )
        return pa.table(tiles).append_column(
            "shard", pa.repeat(rows["shard"][0], len(tiles))
        )

    return partial_counts.groupBy("shard").applyInArrow(
        sum_counts,
        "other long, places binary, neighbours binary, counts binary, shard long",
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def find_best_classes(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return each unit's best class, given its self-loops and the class counts ``after`` and ``before`` it."""
    current_classes = np.atleast_1d(current_classes)
    self_loops = np.reshape(self_loops, (-1, 1))
    after, before = np.atleast_2d(after, before)
    is_current = current_classes[:, None] == np.arange(len(transitions))
    within_class = after + before + self_loops
    total = after.sum(axis=1, keepdims=True) + self_loops

    gains = _compute_cross_class_gains(transitions, current_classes, after, before)
    gains += _compute_cross_class_gains(transitions.T, current_classes, before, after)
    gains += _n_log_n_delta(
        np.diagonal(transitions) - is_current * within_class, within_class
    )
    gains -= 2 * _n_log_n_delta(transitions.sum(axis=1) - is_current * total, total)
    best = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[np.arange(len(best)), best] > gains[is_current], best, current_classes
    )


def _compute_cross_class_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain from successors in other classes, per unit and candidate class."""
    gains = np.zeros(after.shape)
    rows = np.arange(len(after))
    units, other_classes = np.nonzero(
        (after > 0) & (current_classes[:, None] != np.arange(len(transitions)))
    )
    counts = after[units, other_classes].astype(np.int64)

    # Cells outside a unit's current class contain none of its bigrams, so the gain only needs
    # computing once per distinct (count, class) pair.
    unique_pairs, inverse = np.unique(
        counts * len(transitions) + other_classes, return_inverse=True
    )
    increments, columns = np.divmod(unique_pairs, len(transitions))
    deltas = _n_log_n_delta(transitions.T[columns], increments[:, None])
    deltas[np.arange(len(unique_pairs)), columns] = 0
    starts = find_run_boundaries(units)[:-1]
    gains[units[starts]] = np.add.reduceat(deltas[inverse], starts)

    intra_class_units = np.flatnonzero(after[rows, current_classes])
    own_classes = current_classes[intra_class_units]
    gains[intra_class_units] += _n_log_n_delta(
        transitions.T[own_classes] - before[intra_class_units],
        after[intra_class_units, own_classes, None],
    )
    current_gains = _n_log_n_delta(
        transitions[current_classes[units], other_classes] - counts, counts
    )
    gains[rows, current_classes] = np.bincount(units, current_gains, len(after))
    return gains


def _init_class_assignments(
    spark: SparkSession, sharding: Sharding, classes: int
) -> DataFrame:
    members = sequence("id", lit(sharding.units - 1), lit(sharding.shards))
    initial_classes = transform(
        members, lambda u: when(u > 0, 1 + (u - 1) % (classes - 1)).otherwise(0)
    )
    shards = spark.range(min(sharding.shards, sharding.units))
    return shards.select(
        col("id").alias("shard"), initial_classes.cast("array<int>").alias("classes")
    )


def _apply_with_classes(
    rows: DataFrame, assignment: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup by shard and call ``func`` with each shard's id, rows and class assignments."""

    def apply_to_shard(shard_rows: pa.Table, shard_assignment: pa.Table) -> pa.Table:
        current_classes = shard_assignment["classes"][0].values.to_numpy()
        return func(shard_assignment["owner"][0].as_py(), shard_rows, current_classes)

    shard_classes = assignment.select(
        col("shard").alias("owner"), col("classes").alias("classes")
    )
    return (
        rows.groupBy("shard")
        .cogroup(shard_classes.groupBy("owner"))
        .applyInArrow(apply_to_shard, schema)
    )


def _count_class_contexts(
    tiles: DataFrame,
    assignment: DataFrame,
    sharding: Sharding,
    classes: int,
    parity: int | None,
) -> DataFrame:
    """Count each shard's class bigrams and the contexts of units whose hash has the given ``parity``.

    A context holds a unit's successor class counts, then its predecessor class counts, each
    followed by its self-loop count.
    """
    width = classes + 1

    def label_bigrams(
        shard: int, shard_rows: pa.Table, current_classes: np.ndarray
    ) -> pa.Table:
        def pack_column_indices(other_shard, side, offsets, neighbour_offsets) -> bytes:
            labels = current_classes[unpack(offsets)]
            if other_shard.as_py() == shard:
                labels[unpack(offsets) == unpack(neighbour_offsets)] = classes
            return pack_uints(labels + side.as_py() * width)

        labels = list(
            map(
                pack_column_indices,
                shard_rows["other"],
                shard_rows["side"],
                shard_rows["places"],
                shard_rows["neighbours"],
            )
        )
        output = shard_rows.select(["other", "neighbours", "counts"])
        output = output.rename_columns(["shard", "places", "counts"])
        return output.append_column("columns", pa.array(labels, pa.binary()))

    def aggregate_contexts(
        shard: int, shard_rows: pa.Table, current_classes: np.ndarray
    ) -> pa.Table:
        cells = _unpack_all(shard_rows["places"]) * (2 * width) + _unpack_all(
            shard_rows["columns"]
        )
        contexts = np.bincount(
            cells, _unpack_all(shard_rows["counts"]), len(current_classes) * 2 * width
        )
        contexts = contexts.reshape(len(current_classes), -1)
        sums = np.array(
            [
                contexts[current_classes == class_id, :width].sum(axis=0)
                for class_id in range(classes)
            ]
        )
        unit_parities = hash_ngrams(sharding.members(shard).astype(np.uint64), 1) % 2
        movable = np.flatnonzero(unit_parities == parity)
        movable_contexts = contexts[movable].ravel()
        is_nonzero = movable_contexts > 0
        row = {
            "shard": shard,
            "classes": current_classes,
            "transitions": (sums[:, :-1] + np.diag(sums[:, -1])).ravel().astype(float),
            "movable": pack_uints(movable),
            "filled": pack_uints(np.packbits(is_nonzero)),
            "counts": pack_uints(movable_contexts[is_nonzero]),
        }
        return pa.table({name: [value] for name, value in row.items()})

    directed_tiles = tiles.select(
        col("other").alias("shard"),
        col("shard").alias("other"),
        col("neighbours").alias("places"),
        col("places").alias("neighbours"),
        "counts",
        lit(0).alias("side"),
    )
    if parity is not None:
        directed_tiles = directed_tiles.unionByName(tiles.withColumn("side", lit(1)))
    labelled = _apply_with_classes(
        directed_tiles,
        assignment,
        label_bigrams,
        "shard long, places binary, counts binary, columns binary",
    )
    return _apply_with_classes(
        labelled,
        assignment,
        aggregate_contexts,
        "shard long, classes array<int>, transitions array<double>, movable binary, "
        "filled binary, counts binary",
    )


def _collect_class_bigrams(contexts: DataFrame, classes: int) -> np.ndarray:
    cells = contexts.select(posexplode("transitions").alias("cell", "count"))
    transitions = np.zeros(classes**2)
    for cell, total in cells.groupBy("cell").sum("count").collect():
        transitions[cell] = total
    return transitions.reshape(classes, classes)


def _reassign_classes(contexts: DataFrame, transitions: np.ndarray) -> DataFrame:
    def reassign_shard(current_classes, movable, nonzero_mask, counts) -> np.ndarray:
        new_classes = current_classes.values.to_numpy().copy()
        movable = unpack(movable)
        context_counts = np.zeros((len(movable), 2, len(transitions) + 1))
        context_counts.ravel()[
            np.unpackbits(unpack(nonzero_mask), count=context_counts.size).view(bool)
        ] = unpack(counts)
        for start in range(0, len(movable), _UNITS_PER_BATCH):
            chunk = slice(start, start + _UNITS_PER_BATCH)
            context = (
                context_counts[chunk, 0, :-1],
                context_counts[chunk, 1, :-1],
                context_counts[chunk, 0, -1],
            )
            new_classes[movable[chunk]] = find_best_classes(
                transitions, new_classes[movable[chunk]], *context
            )
        return new_classes

    def reassign_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, *state in zip(*batch.columns):
                yield pa.record_batch(
                    {"shard": [shard.as_py()], "classes": [reassign_shard(*state)]}
                )

    states = contexts.select("shard", "classes", "movable", "filled", "counts")
    return states.mapInArrow(reassign_partition, "shard long, classes array<int>")
