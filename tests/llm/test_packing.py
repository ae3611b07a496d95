import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epitide.llm import packing, queries, tokenization
from tests.llm.corpus import documents, sorted_rows, generate_text, read_texts

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / "byte_bpe_50k.json").read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = tokenization.WordwiseEncoder(TOKENIZER_JSON)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*ids_of(text), 0], "<u4")
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def assert_efficient_packing(packed_rows, capacity, spare_sequences):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= math.ceil(sequence_lengths.total() / capacity) + spare_sequences
    )


FRAGMENTS = [
    *"  \n\n\t\r\x00\x1c\x85\xa0 　'.<é中😀7",
    "s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None)
@example(["\n\n", "0"])
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(texts):
    token_ids, offsets = ENCODER.encode(
        pa.array(["sliced off", *texts], pa.string())[1:]
    )
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encoding_is_correct_after_word_cache_reset(monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHED_WORDS", 10)
    for text in generate_text(0), generate_text(1), generate_text(0):
        assert ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_chunk_placement_minimizes_sum_of_squares(lengths):
    gaps = []
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 12)
    ):
        costs = {}
        for i, gap in enumerate(gaps):
            gap_counts = Counter([*gaps[:i], gap - length, *gaps[i + 1 :]])
            if gap >= length:
                costs[i] = (
                    sum(count**2 for gap_size, count in gap_counts.items() if gap_size),
                    gap,
                )
        if costs:
            assert costs[sequence_id] == min(costs.values())
        else:
            assert sequence_id == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_sample_documents_are_chunked_correctly_and_packed_efficiently(
    spark, larger_dir
):
    packed_rows = queries.packed_sequences(spark, larger_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(read_texts(larger_dir), 2048)
    ]
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(expected)
    assert_efficient_packing(packed_rows, 2048, spare_sequences=1)


def test_edge_case_rows_round_trip_through_sharded_packing(spark):
    rows = [
        (0, None),
        (1, ""),
        (None, "x"),
        (2, " a" * 63),
        (2, " a" * 63),
        (3, " a" * 64),
    ]
    rows += [
        (4, generate_text(0, 30_000)),
        *((i, generate_text(i, i % 20)) for i in range(5, 400)),
    ]
    chunks_df = packing.tokenize_into_chunks(documents(spark, rows), capacity=64)
    packed_df = packing.pack_chunks(chunks_df, capacity=64, shard_pieces=500)
    assert_efficient_packing(packed_df.collect(), 64, spare_sequences=8)

    sequences = dict(packing.assemble_sequences(packed_df).drop("offsets").collect())
    restored_chunks = [
        (
            *row[:4],
            bytes(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in packed_df.collect()
    ]
    assert sorted_rows(restored_chunks) == sorted_rows(expected_pieces(rows, 64))


def test_packing_is_independent_of_input_partitioning(spark):
    def pack_with_partitions(n_partitions):
        chunks_df = spark.range(0, 300, 1, n_partitions).selectExpr(
            "id", "1 + id * id % 61 AS length"
        )
        return sorted_rows(
            packing.pack_chunks(chunks_df, capacity=64, shard_pieces=70).collect()
        )

    assert pack_with_partitions(1) == pack_with_partitions(7)


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_chunks(
        packing.tokenize_into_chunks(documents(spark, []))
    ).isEmpty()


def test_rejects_tokenizer_incompatible_with_wordwise_encoding(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_into_chunks(
            documents(spark, []), str(TOKENIZER_DIR / "word_bpe_49k.json")
        )
