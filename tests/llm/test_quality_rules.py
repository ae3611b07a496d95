import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from epitide.llm import binomial, quality_rules, queries
from epitide.llm.quality_rules import (
    RiskBudget,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    measure,
)
from tests.llm.corpus import (
    documents,
    sorted_rows,
    generate_text,
    split,
    read_table,
    read_texts,
    table,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def exact_binomial_tail(k, n, rate):
    log_probs = (
        math.log(math.comb(n, j)) + j * math.log(rate) + (n - j) * math.log1p(-rate)
        for j in range(k + 1)
    )
    return sum(map(math.exp, log_probs))


def test_metrics_match_brute_force_and_predictions_match_labels(spark, larger_dir):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, larger_dir).collect()
    }
    for doc_id, text in read_texts(larger_dir):
        assert tuple(
            results[doc_id][name] for name in METRIC_COLUMNS
        ) == brute_force_quality_metrics(text)
    labels = read_table(larger_dir, "labels").to_pylist()
    base_passed_labels = [
        label for label in labels if not results[label["doc_id"]].base_failed
    ]
    mismatches = [
        label
        for label in base_passed_labels
        if results[label["doc_id"]].kept != bool(label["quality"])
    ]
    assert len(mismatches) <= 0.01 * len(base_passed_labels)


def test_edge_case_rows_fall_back_to_base_rules_without_labels(spark):
    half_repeated = " ".join([*words(1, 15), "x", *words(1, 15), *words(2, 29)])
    texts = [
        None,
        "",
        " \t\x0b",
        "a a a a",
        "é😀 #\n \n \né😀 #\r\né😀 #",
        half_repeated,
        "a b " * 99_999,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(3)),
        (None, "short"),
        (9, generate_text(4, 50)),
        (9, generate_text(4, 50)),
    ]
    result_df = evaluate_quality(
        documents(spark, rows), make_labels_df(spark, [(None, 1), (9, None)])
    )
    expected = [
        (
            i,
            *brute_force_quality_metrics(text),
            not brute_force_quality_metrics(text)[-1],
        )
        for i, text in rows
    ]
    assert sorted_rows(
        result_df.select("doc_id", *METRIC_COLUMNS, "kept").collect()
    ) == sorted_rows(expected)
    assert brute_force_quality_metrics(half_repeated)[-2:] == (30, False)


def test_binomial_tails_and_bounds_are_exact(spark):
    cases = [
        (0, 1, 0.5),
        (0, 300, 0.05),
        (3, 20, 0.4),
        (21, 1000, 0.05),
        (900, 20_000, 0.05),
    ]
    k, n = col("k"), col("n")
    result_df = table(spark, "k long, n long, rate double", cases).select(
        "*",
        binomial.lower_tail_probability(k, n, col("rate")),
        binomial.clopper_pearson_upper_bound(k, n, 0.01),
    )
    for errors, trials, rate, tail, bound in result_df.collect():
        assert tail == pytest.approx(
            exact_binomial_tail(errors, trials, rate), rel=1e-9
        )
        assert exact_binomial_tail(errors, trials, bound) == pytest.approx(
            0.01, rel=1e-6
        )


def make_text_with_symbols(seed, n_symbols):
    return generate_text(seed, 100) + "#" * n_symbols


def test_per_stratum_cutoffs_retain_good_documents(spark):
    """Symbols indicate low quality in prose but are normal in code. In 'mixed', most symbol-heavy
    texts are bad, but 10% of good texts are also symbol-heavy, so no cutoff meets the risk budget.
    """
    groups = [
        ("prose", 0, 1, 320),
        ("prose", 50, 0, 40),
        ("code", 50, 1, 320),
        ("code", 150, 0, 40),
        ("mixed", 0, 1, 360),
        ("mixed", 50, 1, 40),
        ("mixed", 50, 0, 200),
        ("rare", 0, 1, 20),
        (None, 50, 0, 20),
    ]
    cases = [group[:3] for group in groups for _ in range(group[3])]
    docs_df = documents(
        spark,
        [
            (i, make_text_with_symbols(i, n), lang)
            for i, (lang, n, _) in enumerate(cases)
        ],
    )
    labels_df = make_labels_df(spark, [(i, case[2]) for i, case in enumerate(cases)])

    calibrations = {
        row.stratum: row
        for row in calibrate_cutoffs(measure(docs_df), labels_df).collect()
    }
    symbol_cutoffs = {
        stratum: row.cutoffs.max_symbols_per_word
        for stratum, row in calibrations.items()
    }
    assert symbol_cutoffs == {
        "prose": 0.1,
        "code": 1.0,
        "mixed": math.inf,
        None: math.inf,
    }
    assert calibrations["prose"].risk_bound == pytest.approx(
        1 - (0.05 / (4 * 1024)) ** (1 / 320)
    )

    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    expected_counts = {"prose": 320, "code": 320, "mixed": 600, "rare": 20, None: 20}
    assert dict(filtered_df.groupBy("lang").count().collect()) == expected_counts


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_filter_drops_low_quality_rows_and_materializes_only_cutoffs(
    spark, monkeypatch, new_scratch, broadcast_rows
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(
        spark,
        [(i, make_text_with_symbols(i, 50 * (i % 10 == 0)), "en") for i in range(500)],
    )
    labels_df = make_labels_df(spark, [(i, int(i % 10 > 0)) for i in range(400)])
    filtered_rows = drop_low_quality(docs_df, labels_df).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [
        i for i in range(500) if i % 10
    ]
    assert [name.partition("-")[0] for name in new_scratch()] == ["cutoffs"]


def test_cutoffs_just_over_risk_budget_are_rejected_in_all_strata(spark):
    rng = random.Random(0)
    cases = [
        (str(s), 50 * (rng.random() < 0.22), 1) for s in range(30) for _ in range(60)
    ]
    cases += [(str(s), 50, 0) for s in range(30) for _ in range(30)]
    docs_df = documents(
        spark,
        [
            (i, make_text_with_symbols(i, n), lang)
            for i, (lang, n, _) in enumerate(cases)
        ],
    )
    labels_df = make_labels_df(spark, [(i, case[2]) for i, case in enumerate(cases)])
    cutoffs_df = calibrate_cutoffs(
        measure(docs_df), labels_df, RiskBudget(false_rejection=0.2, min_labels=1)
    )
    assert [row.bad_rejected for row in cutoffs_df.collect()] == [0] * 30


def test_calibration_counts_duplicate_texts_once(spark):
    docs_df = documents(
        spark,
        [
            (0, make_text_with_symbols(0, 50)),
            *((i, generate_text(1)) for i in range(1, 500)),
        ],
    )
    labels_df = make_labels_df(spark, [(i, min(i, 1)) for i in range(500)])
    assert calibrate_cutoffs(measure(docs_df), labels_df).select(
        "n_good", "bad_rejected"
    ).collect() == [(1, 0)]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), make_labels_df(spark, [])).isEmpty()
