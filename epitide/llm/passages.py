"""Executor-side steps of substring deduplication: anchor windows, split passages and match them.

A window is identified by the position of its first word. A passage is a run of consecutive windows
in a document, beginning at ``start``, together with the words they cover.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from epitide.llm.batches import (
    Words,
    hash_ngrams,
    concat_ranges,
    find_run_boundaries,
    iter_text_slices,
)
from epitide.llm.suffix_automaton import SuffixAutomaton

_PASSAGES_PER_BATCH = 1000
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

PASSAGE_SCHEMA = pa.schema(
    {
        "row_key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "shard": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "text": pa.string(),
    }
)


def group_windows_by_anchor(
    batches: Iterable[pa.RecordBatch], window_size: int, ngram_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor: their lowest-hash n-gram, or minimizer."""
    for batch in iter_text_slices(batches):
        words = Words.split(batch["text"])
        ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
        window_counts = np.maximum(words.counts - window_size + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        anchor_positions = _sliding_argmin(ngram_hashes, window_size - ngram_size + 1)[
            window_starts
        ]
        boundaries = find_run_boundaries(anchor_positions)
        row_indices = np.repeat(np.arange(len(window_counts)), window_counts)[
            boundaries[:-1]
        ]
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_positions[boundaries[:-1]]].view(
                    np.int64
                ),
                "row_key": batch["row_key"].take(row_indices),
                "start": batch["start"].take(row_indices),
                "offset": (
                    window_starts[boundaries[:-1]] - words.offsets[row_indices]
                ).astype(np.int32),
                "windows": np.diff(boundaries).astype(np.int32),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's argmin by the upper 32 hash bits, taking the leftmost on ties."""
    indexed_hashes = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indexed_hashes = np.minimum(indexed_hashes[:-step], indexed_hashes[step:])
        current_width += step
    return (indexed_hashes & _LOW_32_BITS_MASK).astype(np.int64)


def split_into_passages(
    batches: Iterable[pa.RecordBatch],
    window_size: int,
    section_size: int,
    references: Mapping[int, dict],
) -> Iterator[dict]:
    """Split texts into passages according to the shard assignments in their ``runs``.

    ``references`` maps some shards to a reference ``doc_id`` and ``automaton``. Passages from later
    documents are matched against it map-side, and matching spans are emitted with null text.
    """
    for batch in iter_text_slices(batches):
        rows = batch.select(["row_key", "start", "text"]).to_pylist()
        for row, runs in zip(rows, batch["runs"]):
            words = row["text"].encode().split()
            offsets, window_counts, shards = (
                field.to_numpy() for field in runs.values.flatten()
            )
            skipped_windows = offsets + window_counts - np.cumsum(window_counts)
            sections = (row["start"] + offsets) // section_size
            for run_start, run_end in pairwise(
                find_run_boundaries(shards, sections, skipped_windows).tolist()
            ):
                start = int(offsets[run_start])
                end = int(offsets[run_end - 1] + window_counts[run_end - 1])
                passage = {
                    **row,
                    "shard": int(shards[run_start]),
                    "start": row["start"] + start,
                }
                passage_words = words[start : end + window_size - 1]
                reference = references.get(passage["shard"])
                if reference and reference["doc_id"] < row["row_key"]["doc_id"]:
                    automaton = SuffixAutomaton(**reference["automaton"])
                    match_lengths = automaton.matching_statistics(passage_words)
                    yield from _split_by_match(
                        passage, passage_words, match_lengths, window_size
                    )
                else:
                    yield _slice_passage(
                        passage, passage_words, 0, len(passage_words), is_repeat=False
                    )


def match_passages(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[dict]:
    """Match each shard's passages against an incrementally built suffix automaton.

    Passages must arrive in corpus order. Duplicate spans are emitted with null text. Spans that are
    unmatched within one part of a split shard keep their text.
    """
    passages = (
        passage for batch in iter_text_slices(batches) for passage in batch.to_pylist()
    )
    for _, shard_passages in groupby(passages, itemgetter("shard", "part")):
        automaton = SuffixAutomaton()
        for _, duplicates in groupby(shard_passages, itemgetter("row_key", "start")):
            passage = next(duplicates)
            words = passage["text"].encode().split()
            for span in _split_by_match(
                passage, words, automaton.add(words), window_size
            ):
                if span["text"] is None or passage["part"] is not None:
                    yield span


def _split_by_match(
    passage: dict, words: list[bytes], match_lengths: list[int], window_size: int
) -> Iterator[dict]:
    """Split a passage into maximal runs of matched and unmatched windows."""
    is_match = np.array(match_lengths[window_size - 1 :]) >= window_size
    for start, end in pairwise(find_run_boundaries(is_match).tolist()):
        yield _slice_passage(
            passage, words, start, end + window_size - 1, is_match[start]
        )


def _slice_passage(
    passage: dict, words: list[bytes], start: int, end: int, is_repeat: bool
) -> dict:
    text = None if is_repeat else b" ".join(words[start:end])
    return {
        **passage,
        "start": passage["start"] + start,
        "end": passage["start"] + end,
        "text": text,
    }


def to_record_batches(passages: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for rows in batched(passages, _PASSAGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, PASSAGE_SCHEMA)
