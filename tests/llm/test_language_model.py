import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from epitide import files
from epitide.llm import exchange, queries
from epitide.llm.language_model import (
    END_TOKEN,
    ModelSettings,
    score_documents,
    train_class_model,
)
from tests.llm.corpus import ascii_lower, documents, split, read_texts, words

ARTICLES = words(1, 3)
NOUNS = words(2, 12)
VERBS = words(3, 9)
SMALL_MODEL_SETTINGS = ModelSettings(
    classes=6, ending_groups=5, passes=6, broadcast_words=25
)


def tokens(text):
    return [*split(ascii_lower(text)), END_TOKEN]


def sentence(seed):
    rng = random.Random(seed)
    return " ".join(map(rng.choice, [ARTICLES, NOUNS, VERBS, ARTICLES, NOUNS]))


TRAINING_TEXTS = [*map(sentence, range(600)), "rare Rare words É", "", None]


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(
        documents(spark, enumerate(TRAINING_TEXTS)), SMALL_MODEL_SETTINGS
    )


@pytest.fixture(scope="module")
def classes(model):
    return dict(model.word_classes().select("word", "class").collect())


def test_sample_counts_are_exact_and_class_model_beats_unigram_on_holdout(
    spark, larger_dir
):
    texts = dict(read_texts(larger_dir))
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for i in texts.keys() - holdout_ids for token in tokens(texts[i])
    )
    total = counts.total()
    scored = queries.language_model_scores(spark, larger_dir).collect()
    assert len(scored) == len(texts)
    for row in scored:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row[1:5] == (
            row.doc_id in holdout_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-12)
    assert (
        np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.95
    )


def test_exchange_clustering_separates_parts_of_speech(classes):
    classes_by_pos = [
        {classes[word] for word in pos_words}
        for pos_words in (ARTICLES, NOUNS, VERBS, [END_TOKEN])
    ]
    assert sum(map(len, classes_by_pos)) == len(set().union(*classes_by_pos))


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(4000)] for prefix in "nv")
    texts = [
        *(f"the {noun} fell" for noun in nouns),
        *(f"we {verb} it" for verb in verbs),
    ]
    trained_model = train_class_model(documents(spark, enumerate(texts)))
    word_classes = dict(trained_model.word_classes().select("word", "class").collect())
    assert not {word_classes[noun] for noun in nouns} & {
        word_classes[verb] for verb in verbs
    }


def test_model_is_independent_of_shard_size_and_broadcast_limit(
    spark, model, classes, monkeypatch
):
    monkeypatch.setattr(exchange, "_SHARD_BIGRAMS", 800)
    docs_df = documents(spark, enumerate(TRAINING_TEXTS))
    sharded_model = train_class_model(
        docs_df, replace(SMALL_MODEL_SETTINGS, broadcast_words=2)
    )
    assert (
        dict(sharded_model.word_classes().select("word", "class").collect()) == classes
    )
    assert (sharded_model.transitions == model.transitions).all()


def test_full_vocabulary_is_not_broadcast(spark, monkeypatch, capsys):
    original_store = files.WorkFolder.store

    def explain_and_store(work_dir, df):
        df.explain()
        return original_store(work_dir, df)

    monkeypatch.setattr(files.WorkFolder, "store", explain_and_store)
    docs_df = documents(spark, enumerate(TRAINING_TEXTS))
    score_documents(
        docs_df, train_class_model(docs_df, replace(SMALL_MODEL_SETTINGS, passes=1))
    )
    plans = capsys.readouterr().out
    assert "Join [unit" in plans and "Broadcast" not in plans


def test_best_class_maximizes_recomputed_log_likelihood():
    rng = np.random.default_rng(0)
    stream = rng.integers(12, size=300)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(stream, 1), stream), 1)
    assignment = np.array([0, *rng.integers(1, 5, size=11)])

    def count_transitions(unit, word_class):
        membership = np.eye(5)[np.where(np.arange(12) == unit, word_class, assignment)]
        return membership.T @ bigrams @ membership

    for unit in range(1, 12):
        other_membership = np.eye(5)[assignment] * (np.arange(12) != unit)[:, None]
        context = (
            bigrams[unit] @ other_membership,
            bigrams[:, unit] @ other_membership,
            bigrams[unit, unit],
        )
        best_class = exchange.find_best_classes(
            count_transitions(unit, assignment[unit]), assignment[unit], *context
        )
        assert best_class == max(
            range(1, 5),
            key=lambda c: exchange.log_likelihood(count_transitions(unit, c)),
        )


def test_next_word_probabilities_sum_to_one_for_each_class(model, classes):
    weights = np.ones(SMALL_MODEL_SETTINGS.classes)
    for word, count in model.vocabulary.collect():
        weights[classes[word]] += count + 1
    assert 10 ** model.step_scores() @ weights == pytest.approx(1)


def test_edge_case_scores_match_brute_force(spark, model, classes):
    stream = [token for text in TRAINING_TEXTS for token in tokens(text)]
    counts = Counter(stream)
    expected_transitions = np.zeros_like(model.transitions)
    for left, right in pairwise([END_TOKEN, *stream]):
        expected_transitions[classes[left], classes[right]] += 1
    assert (model.transitions == expected_transitions).all()

    reversed_sentence = " ".join(reversed(sentence(7000).split()))
    texts = [
        None,
        "",
        "RARE É words",
        sentence(7000),
        reversed_sentence,
        " ".join([sentence(1)] * 30_000),
    ]
    scored = score_documents(
        documents(spark, [*enumerate(texts), (1, ""), (None, "")]), model
    )
    scored, step_scores = scored.collect(), model.step_scores()
    assert Counter(row.doc_id for row in scored) == Counter([*range(6), 1, None])
    for row in scored:
        bigrams = pairwise([END_TOKEN, *tokens(texts[row.doc_id or 0])])
        log_probs = [
            step_scores[classes[a], classes[b]] + math.log10(counts[b] + 1)
            for a, b in bigrams
        ]
        assert row.score == pytest.approx(sum(log_probs))
    perplexities = {row.doc_id: row.perplexity for row in scored}
    assert 10 * perplexities[3] < perplexities[4]


def test_training_and_scoring_handle_empty_input(spark, model):
    assert score_documents(documents(spark, []), model).isEmpty()
    empty_model = train_class_model(
        documents(spark, []), ModelSettings(classes=10, passes=1)
    )
    row = score_documents(documents(spark, [(1, "new")]), empty_model).first()
    assert row == (1, 2, 0, 0, pytest.approx(-2), pytest.approx(10))
