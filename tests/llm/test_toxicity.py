"""The insults in these tests are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from epitide.llm import gru, queries, toxicity_model
from epitide.llm.toxicity import SampleLimits, score_toxicity, train_toxicity_model
from epitide.llm.toxicity_model import NetworkSettings
from tests.llm.corpus import documents, read_table, table, words

VOCABULARY = words(0, 400)


def text(seed, length=40, insult=None, position=None):
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=length)
    if insult:
        tokens[rng.randrange(length) if position is None else position] = insult
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, text(i, insult=f"grumblok{words(i, 1)[0][:2]}" * (i % 4 == 0)))
        for i in range(600)
    ]
    labels = [*((i, int(i % 4 == 0)) for i in range(600)), (None, 1), (1, None), (0, 0)]
    settings = NetworkSettings(steps=200)
    return train_toxicity_model(
        documents(spark, rows), make_labels_df(spark, labels), settings=settings
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 4, rng)
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    d_logits = rng.normal(size=2)
    gradients, d_inputs = gru.Activations.of(weights, inputs).gradients(d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in 1e-6, -2e-6, 1e-6:
                values[index] += delta
                losses.append(gru.Activations.of(weights, inputs).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_unseen_insult_variant_at_any_position(model):
    texts = [
        text(1000 + position, 100, "Grumblokish!", position) for position in range(100)
    ]
    scores, starts = model.score(pa.array(texts))
    assert scores.min() > 0.5
    assert all(start <= position < start + 32 for position, start in enumerate(starts))
    assert (
        model.score(pa.array([text(seed, 300) for seed in range(2000, 2100)]))[0].max()
        < 0.3
    )


def test_scoring_handles_edge_case_rows(spark, model):
    long_text = text(0, 200_000, "grumblok", -1)
    short_text = "grumblok"
    rows = [
        (0, None),
        (1, ""),
        (2, "?! 😀\x00"),
        (3, "x" * 500_000),
        (4, long_text),
        (5, short_text),
        (5, short_text),
    ]
    scored = score_toxicity(
        documents(spark, [*rows, (None, short_text)]), model
    ).collect()
    assert [row.doc_id for row in scored if row.score > 0.5] == [4, 5, 5, None]
    assert [row.score for row in scored[:2]] == [0, 0] and len(scored) == 8
    assert scored[4].window_start == 200_000 - 32
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.1), ([(1, 0)], 1 / 11), ([(1, 1)], 2 / 11)]
)
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, marks, share):
    docs_df = documents(spark, [(1, text(1))])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, marks))
    )
    assert scored_df.first().score == pytest.approx(share)


@pytest.mark.parametrize(
    "bound", [SampleLimits(texts=5), SampleLimits(text_bytes=5 * 8)]
)
def test_training_respects_sample_limits(spark, monkeypatch, bound):
    monkeypatch.setattr(toxicity_model, "fit", lambda _texts, toxic, *_: sorted(toxic))
    docs_df = documents(spark, [(i, f"text {i:03}") for i in range(100)])
    sampled_labels = train_toxicity_model(
        docs_df, make_labels_df(spark, [(i, i % 2) for i in range(100)]), bound
    )
    assert sampled_labels == [False] * 5 + [True] * 5


def test_very_long_texts_do_not_exhaust_sample_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(toxicity_model, "fit", lambda texts, *_: len(texts))
    docs_df = documents(
        spark, [(i, f"text {i:03}" * (50_000 if i < 10 else 1)) for i in range(60)]
    )
    labels_df = make_labels_df(spark, [(i, 1) for i in range(60)])
    assert (
        train_toxicity_model(docs_df, labels_df, SampleLimits(text_bytes=2**19)) == 50
    )


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, larger_dir):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, larger_dir).collect()
    }
    assert len(scored) == read_table(larger_dir).num_rows
    labels = [
        row
        for row in read_table(larger_dir, "labels").to_pylist()
        if scored[row["doc_id"]].held_out
    ]
    is_toxic = np.array([label["toxic"] == 1 for label in labels])
    scores = np.array([scored[label["doc_id"]].score for label in labels])
    assert (scores[is_toxic, None] > scores[~is_toxic]).mean() > 0.8
    assert ((scores >= 0.3) == is_toxic).mean() > 0.9
