"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by remaining capacity (gap) and places
each chunk so as to minimize the sum of the squared counts. This keeps gaps of every size available,
so later chunks tend to find an exact fit.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from epitide.llm.batches import counts_to_offsets, concat_ranges, iter_text_slices
from epitide.llm.frames import staged_job
from epitide.llm.tokenization import WordwiseEncoder, validate_tokenizer_definition

SEQUENCE_TOKENS = 2048

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_ID_TYPE = np.dtype("<u4")
_ROW_NUMBER_BITS = 33

# Each slice is looked up against the entire word cache, so fewer, larger slices are cheaper.
_SLICE_BYTES = 6 * 2**20


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split it into chunks that fit a sequence.

    Only documents longer than ``capacity`` are split, and only the first chunk may be short. ``ids``
    holds a chunk's token IDs as little-endian uint32; ``start`` is its token offset in the document.
    The tokenizer file is read on the driver, from ``$TOKENIZER_DIR`` by default.

    Null or empty text yields one chunk containing only the EOS token. Every row is chunked,
    including duplicates and rows with a null ID. Empty input returns an empty result. Other columns
    are ignored.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            encoder = encoder or WordwiseEncoder(definition_bc.value)
            token_ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                _ID_TYPE, copy=False
            )
            yield _build_chunk_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    chunk_lengths = np.minimum(chunk_ends, capacity)
    byte_offsets = (counts_to_offsets(chunk_lengths) * token_ids.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_ends - chunk_lengths,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack chunks in the given order and return each chunk's sequence ID and offset.

    A new sequence is opened only when no open one has room: the input is finite, so a sequence
    opened to balance the counts might never be filled. Ties go to the tightest fit.
    """
    gap_counts = np.zeros(capacity + 1)
    open_by_gap = defaultdict(list)
    sequence_ids, offsets, num_sequences = [], [], 0
    for length in lengths:
        source_counts = gap_counts[length:]
        target_counts = gap_counts[: capacity + 1 - length]
        cost_deltas = np.where(
            source_counts > 0, (1 - 2 * source_counts) + (2 * target_counts + 1), np.inf
        )
        # A sequence that becomes full is closed instead of being counted at gap 0.
        cost_deltas[0] -= 1
        gap = length + int(cost_deltas.argmin())
        if gap_counts[gap]:
            gap_counts[gap] -= 1
            sequence_id = open_by_gap[gap].pop()
        else:
            gap = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        if gap > length:
            gap_counts[gap - length] += 1
            open_by_gap[gap - length].append(sequence_id)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return sequence_ids, offsets


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 20_000
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to chunks of any ``length`` up to capacity.

    Chunks are distributed round-robin into shards of about ``shard_pieces`` chunks. Each shard is
    packed longest first, with ties in input order, and wastes one or two sequences. Only lengths
    are sent to the packer; other columns are passed through, regardless of their names.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_chunks = shard.sort_by(
            [("length", "descending"), ("serial", "ascending")]
        )
        lengths = sorted_chunks["length"].fill_null(0).to_pylist()
        if not 0 < lengths[-1] <= lengths[0] <= capacity:
            raise ValueError(f"every piece must have 1 to {capacity} tokens")
        local_sequence_ids, offsets = pack_sum_of_squares(lengths, capacity)
        sequence_ids = np.array(local_sequence_ids) + (shard["shard"][0].as_py() << 32)
        return pa.table(
            {
                "serial": sorted_chunks["serial"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    # Materialize so the generated IDs stay stable, even after executor loss.
    row = struct(*chunks.drop("sequence_id", "offset").columns).alias("row")
    with_ids = chunks.select(monotonically_increasing_id().alias("serial"), row)
    with staged_job(chunks.sparkSession) as job:
        materialized_chunks = job.keep(with_ids, "pieces")
    assignments = (
        materialized_chunks.select(
            "serial",
            "row.length",
            _assign_round_robin_shard(materialized_chunks, shard_pieces).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    return materialized_chunks.join(assignments, "serial").select(
        "row.*", "sequence_id", "offset"
    )


def _assign_round_robin_shard(
    materialized_chunks: DataFrame, shard_pieces: int
) -> Column:
    """Assign shards round-robin by global row index, independent of the input partitioning.

    ``serial`` encodes a partition ID and a row number; per-partition counts give the global index.
    """
    partition = shiftright("serial", _ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(materialized_chunks.groupBy(partition).count().collect())
    offsets = counts_to_offsets(
        [
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0) + 1)
        ]
    )
    partition_offset = from_json(lit(str(offsets.tolist())), "array<long>")[partition]
    return (partition_offset + col("serial") % 2**_ROW_NUMBER_BITS) % max(
        math.ceil(offsets[-1] / shard_pieces), 1
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )
