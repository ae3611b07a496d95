import hashlib
import random
import re
from collections import defaultdict

from epitide.llm import frames, queries
from epitide.llm.decontamination import find_contamination
from epitide.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sorted_rows,
    generate_text,
    read_texts,
    table,
    words,
)

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 12, bool(tokenize(text)))):
            ngram_index[tokenize(text)[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        hit_items = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    hit_items |= item_ids - {None}
        yield doc_id, len(tokens), len(hit_positions), sorted(hit_items), 0 < len(
            tokens
        ) <= 20 * len(hit_positions)


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def test_sample_documents_match_brute_force(spark, larger_dir):
    expected = [
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *doc_stats, item_ids, contaminated in brute_force_contamination(
            read_texts(larger_dir), read_texts(larger_dir, "benchmark")
        )
    ]
    result_df = queries.benchmark_contamination(spark, larger_dir).drop("n_near_items")
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)
    assert any(row[-1] for row in expected)


def test_edge_cases_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    passage = words(0, 20)
    items = [
        (10, " ".join(passage)),
        (10, " ".join(passage)),
        (9, " ".join(passage[3:16])),
        (2, "Solo!"),
        (None, "no id"),
        (3, "la " * 14),
        (4, None),
        (5, "?!"),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, ", ".join(passage).upper()),
        (2, ", ".join(passage).upper()),
        (2, generate_text(1)),
        (3, " ".join(passage[:12])),
        (4, "solo " + generate_text(2, 19)),
        (5, "solo " + generate_text(2, 20)),
        (None, "No-id"),
        (None, "id no"),
        (6, "la " * 3000),
        (7, generate_text(3, 150_000) + " " + " ".join(passage[7:])),
        (8, " ".join([*passage[:10], "inserted", *passage[10:]])),
    ]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert sorted_rows(result_df.select(*COLUMNS).collect()) == sorted_rows(
        brute_force_contamination(rows, items)
    )
    near_matches_df = result_df.filter("size(near_item_ids) > 0").select(
        "doc_id", "near_item_ids"
    )
    assert near_matches_df.collect() == [(8, [9, 10])]


def test_full_index_supports_phrase_and_proximity_search(spark):
    rng = random.Random(0)
    tokenized_docs = [rng.choices("abcd", [8, 4, 2, 1], k=100) for _ in range(5)]
    phrase, rarest_offset = ["a", "b", "d", "c"], 2
    expected = []
    for doc_id, tokens in enumerate(tokenized_docs):
        for start in (
            i - rarest_offset for i, token in enumerate(tokens) if token == "d"
        ):
            distances = [
                min(
                    abs(i - start - offset)
                    for i, token in enumerate(tokens)
                    if token == word
                )
                for offset, word in enumerate(phrase)
            ]
            expected += [(doc_id, start, max(distances))] * (max(distances) <= 3)

    index = PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, tokenized_docs)))
    )
    result_df = index.search(
        table(spark, "phrase_id long, words array<string>", [(1, phrase)]), slop=3
    )
    assert sorted_rows(
        result_df.select("row_key.doc_id", "start", "distance").collect()
    ) == sorted_rows(expected)
    assert len({distance for *_, distance in expected}) > 2


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "word")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "word")]), make_benchmark_df(spark, [])
    )
    assert result_df.select(*COLUMNS).collect() == [(1, 1, 0, [], False)]
