import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitide.llm import queries
from epitide.llm.substring_dedup import Sharding, remove_repeated_spans
from epitide.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import documents, sorted_rows, generate_text, split, read_texts


def brute_force_substring_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        tokens, removed = split(text), set()
        for start in range(len(tokens) - window_size + 1):
            if (ngram := tuple(tokens[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        yield doc_id, len(tokens), len(removed), [
            w for i, w in enumerate(tokens) if i not in removed
        ]


def longest_matching_suffix_length(text, indexed_texts):
    suffixes = (text[start:] for start in range(len(text)))
    return max(
        (
            len(suffix)
            for suffix in suffixes
            if any(suffix in other for other in indexed_texts)
        ),
        default=0,
    )


@given(st.lists(st.text("abc", max_size=25), max_size=5))
def test_matching_statistics_equal_longest_matching_suffix_lengths(texts):
    automaton = SuffixAutomaton()
    for i, text in enumerate(texts):
        indexed_texts, prefixes = texts[:i], [
            text[: end + 1] for end in range(len(text))
        ]
        assert automaton.matching_statistics(text) == [
            longest_matching_suffix_length(p, indexed_texts) for p in prefixes
        ]
        assert automaton.add(text) == [
            longest_matching_suffix_length(p, [*indexed_texts, p[:-1]])
            for p in prefixes
        ]
    assert len(automaton.moves) <= 2 * sum(map(len, texts)) + 1


def test_sample_documents_match_brute_force(spark, larger_dir):
    expected = [
        (*counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *counts, remaining_words in brute_force_substring_dedup(
            read_texts(larger_dir), 20
        )
    ]
    assert sorted_rows(
        queries.repeated_passages(spark, larger_dir).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("broadcast_shards", [0, 3])
def test_recursive_shard_splitting_finds_all_duplicates(spark, broadcast_shards):
    rng = random.Random(0)
    shared_passage = generate_text(0, 12)

    def generate_noise():
        return " ".join(rng.choices("abcd", k=rng.randrange(25)))

    rows = [
        (i, f"{generate_noise()} {shared_passage * (i % 3 == 0)} {generate_noise()}")
        for i in rng.sample(range(999), 150)
    ]
    sharding = Sharding(
        section_words=8, copies_per_part=4, broadcast_shards=broadcast_shards
    )
    deduplicated_rows = remove_repeated_spans(
        documents(spark, rows), 6, sharding
    ).collect()
    assert sorted_rows(
        (*row[:3], split(row.text)) for row in deduplicated_rows
    ) == sorted_rows(brute_force_substring_dedup(rows, 6))


def test_handles_edge_case_rows(spark):
    passage = generate_text(0, 20)
    long_text = generate_text(1, 150_000)
    cases = [
        (0, None, [], None),
        (1, " \n", [], " \n"),
        (None, passage, [], passage),
        (2, passage, [], passage),
        (2, passage, [], passage),
        (2, generate_text(2), [], generate_text(2)),
        (
            3,
            f"é😀\n\n{passage.replace(' ', '\t')} after  all",
            [(1, 21)],
            "é😀\n\nafter  all",
        ),
        (4, generate_text(0, 19), [], generate_text(0, 19)),
        (5, passage.upper(), [], passage.upper()),
        (6, "la " * 50_000, [(1, 50_000)], "la "),
        (7, long_text, [], long_text),
        (8, f"new {long_text} end", [(1, 150_001)], "new end"),
    ]
    deduplicated_rows = remove_repeated_spans(
        documents(spark, [case[:2] for case in cases])
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), row.text) for row in deduplicated_rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, spans, text) for doc_id, _, spans, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
