import random
from itertools import combinations

import numpy as np
import pytest

from epitide.llm import linking, queries
from epitide.llm.components import connected_components
from epitide.llm.hamming import HammingIndex, find_hamming_edges, explode_index_keys
from epitide.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sorted_rows,
    generate_text,
    split,
    read_texts,
    table,
    words,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, shingle_size, min_jaccard_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = split(ascii_lower(text))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= min_jaccard_percent * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted_rows((i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles)


def test_sample_documents_match_brute_force(spark, sample_dir):
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted_rows(actual) == brute_force_near_duplicates(
        read_texts(sample_dir), 3, 85
    )
    assert not all(row.kept for row in actual)


def test_sparse_cluster_larger_than_block_size_matches_brute_force(spark):
    rng, original = random.Random(1), words(0, 100)
    rows = []
    for doc_id in range(150):
        edited = list(original)
        for position in rng.sample(range(0, 100, 8), rng.randint(2, 7)):
            edited[position] = "changed"
        rows.append((doc_id, " ".join(edited)))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(3, 85), block_size=16
    )
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert sorted_rows(result_df.select(*COLUMNS).collect()) == expected
    assert 5 < sum(row[-1] for row in expected) < 100


def test_handles_edge_case_rows(spark):
    long_doc_words = words(9, 150_000)
    cases = [
        ((0, None), (0, 0)),
        ((1, ""), (0, 1)),
        ((2, " \n"), (0, 2)),
        ((3, "Two WORDS"), (1, 3)),
        ((4, "two\twords"), (1, 3)),
        ((4, "two\twords"), (1, 3)),
        ((5, "É"), (1, 5)),
        ((6, "é"), (1, 6)),
        ((None, "two words"), (1, None)),
        ((-7, " ".join(words(1, 24))), (20, -7)),
        ((8, " ".join(words(1, 20))), (16, -7)),
        ((9, " ".join(words(2, 24))), (20, 9)),
        ((10, " ".join(words(2, 19))), (15, 10)),
        ((11, " ".join(long_doc_words)), (149_996, 11)),
        ((12, " ".join(long_doc_words[9000:])), (140_996, 11)),
        ((13, "é"), (1, 6)),
        ((13, generate_text(3)), (76, 6)),
    ]
    result_df = find_near_duplicates(documents(spark, [row for row, _ in cases]))
    expected = [
        (i, n_shingles, root, i == root) for (i, _), (n_shingles, root) in cases
    ]
    assert sorted_rows(result_df.select(*COLUMNS).collect()) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def make_signatures_df(spark, signatures):
    return table(
        spark, "node long, signature binary", enumerate(map(bytes, signatures))
    )


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_radius_share_an_index_key(spark, chunk_errors):
    index = HammingIndex(symbols=13, radius=5, symbol_bits=8, chunk_errors=chunk_errors)
    variants = [
        [int(i in positions) for i in range(13)]
        for positions in combinations(range(13), 5)
    ]
    keys_df = explode_index_keys(
        make_signatures_df(spark, [[0] * 13, *variants]), index
    )
    matched_df = (
        keys_df.join(keys_df.filter("node = 0").select("key"), "key")
        .select("node")
        .distinct()
    )
    assert matched_df.count() == 1 + len(variants)


def test_hamming_join_components_match_brute_force(spark):
    signatures = np.random.default_rng(0).integers(2, size=(200, 16), dtype=np.uint8)
    close_pairs = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if (signatures[a] != signatures[b]).sum() <= 2
    ]
    edges_df = find_hamming_edges(
        make_signatures_df(spark, signatures), HammingIndex(16, 2, 8), block_size=3
    )
    assert reference_connected_components(
        range(200), edges_df.collect()
    ) == reference_connected_components(range(200), close_pairs)


def test_large_duplicate_group_produces_linear_edge_count(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "0L AS group", "id AS node", "1D AS weight", "X'0000' AS payload"
    )
    is_similar = HammingIndex(symbols=2, radius=0, symbol_bits=8).within_radius
    edges = linking.link_within_groups(
        duplicates_df.drop("payload"), duplicates_df["node", "payload"], is_similar, 100
    )
    edges = edges.collect()
    assert len(edges) < 1.1 * 5000 and len({root for _, root in edges}) == 1


def test_large_cluster_avoids_redundant_comparisons_across_shared_keys(spark):
    rng = np.random.default_rng(0)
    index = HammingIndex(symbols=96, radius=31)
    signatures = rng.integers(2**16, size=(600, 96), dtype=np.uint16)
    signatures[rng.random(signatures.shape) > 0.03] = 0
    edges = find_hamming_edges(
        make_signatures_df(spark, signatures), index, block_size=256
    ).collect()
    assert set(reference_connected_components(range(600), edges).values()) == {0}
    assert len(edges) < 5 * 600


def test_connected_components_handles_long_paths(spark):
    shuffled = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled, shuffled[1:]),
        (70, 70),
        (1, 0),
    ]
    components_df = connected_components(table(spark, "node long, root long", edges))
    assert dict(components_df.collect()) == dict.fromkeys(range(61), 0) | dict.fromkeys(
        shuffled, 100
    )
