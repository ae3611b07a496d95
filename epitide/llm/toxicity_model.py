"""Toxicity network over word and character features: preprocessing, inference and training."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitide.llm import gru
from epitide.llm.batches import (
    Words,
    hash_ngrams,
    hash_strings,
    counts_to_offsets,
    concat_ranges,
)

_NGRAM_SIZES = (3, 4, 5)
_WINDOWS_PER_BATCH = 256

_MAX_INITIAL_NORM = 3.0
_DENSE_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.01
_EMBEDDING_DAMPING = 1e-5


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        window: Words per window; a new window starts every ``stride`` words.
        embedding: Dimension of both the word embedding and the character n-gram embedding.
        min_count: Minimum document frequency for a word or n-gram to get an embedding.
        steps: Number of gradient steps, each on a class-balanced batch of ``batch_texts`` texts.
    """

    window: int = 32
    stride: int = 24
    embedding: int = 8
    hidden: int = 12
    min_count: int = 3
    steps: int = 300
    batch_texts: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must lie within 1 and window, or words would go unread"
            )


@dataclass(frozen=True)
class _Bags:
    """Embedding bags: word ``i`` sums the embeddings at ``rows[offsets[i]:offsets[i + 1]]``."""

    rows: np.ndarray
    offsets: np.ndarray

    def take(self, words: np.ndarray) -> "_Bags":
        counts = self.offsets[words + 1] - self.offsets[words]
        return _Bags(
            self.rows[concat_ranges(self.offsets[words], counts)],
            counts_to_offsets(counts),
        )

    def embed(self, table: np.ndarray) -> np.ndarray:
        sums = [
            np.add.reduceat(column.take(self.rows), self.offsets[:-1])
            for column in table
        ]
        return np.stack(sums) * self._scales()

    def spread(self, d_embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate word gradients, returning the table rows used and their gradients."""
        rows, inverse = np.unique(self.rows, return_inverse=True)
        d_features = np.repeat(
            d_embeddings * self._scales(), np.diff(self.offsets), axis=1
        )
        return rows, np.stack(
            [np.bincount(inverse, gradient) for gradient in d_features]
        ) * (rows > 0)

    def _scales(self) -> np.ndarray:
        return np.diff(self.offsets).astype(np.float32) ** -0.5


def _tokenize(texts: pa.Array) -> Words:
    """Split into lowercase words and trim punctuation. The last vocabulary entry is for padding."""
    words = Words.split(texts)
    normalized = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation
    ).dictionary_encode()
    vocabulary = pa.concat_arrays(
        [normalized.dictionary, pa.array([""], normalized.dictionary.type)]
    )
    return Words(vocabulary, normalized.indices.to_numpy()[words.codes], words.offsets)


def _extract_features(vocabulary: pa.Array) -> list[_Bags]:
    """Hash each word and its character n-grams, including word boundary markers."""
    joined = "".join(
        [f" {word:1} " for word in vocabulary.to_numpy(zero_copy_only=False)]
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.maximum(pc.utf8_length(vocabulary).to_numpy(), 1) + 2
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(code_points))
    ngram_hashes = np.zeros((len(code_points), len(_NGRAM_SIZES)), np.uint64)
    for column, size in enumerate(_NGRAM_SIZES):
        hashes = hash_ngrams(code_points, size)
        ngram_hashes[: len(hashes), column] = hashes
    counts = sum(np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES)
    return [
        _Bags(hash_strings(vocabulary), np.arange(len(vocabulary) + 1)),
        _Bags(
            ngram_hashes[remaining[:, None] >= _NGRAM_SIZES], counts_to_offsets(counts)
        ),
    ]


def _build_windows(
    words: Words, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's word codes and per-text offsets. Every text has at least one window."""
    last_start = np.maximum(words.counts - settings.window, 0)
    counts = -(-last_start // settings.stride) + 1
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * settings.stride,
        last_start[text_indices],
    )
    positions = (words.offsets[text_indices] + starts)[:, None] + np.arange(
        settings.window
    )
    positions[positions >= words.offsets[text_indices + 1, None]] = len(words.codes)
    return np.append(words.codes, np.int32(len(words.vocabulary) - 1))[
        positions
    ], counts_to_offsets(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """GRU toxicity classifier.

    Each of ``tables`` holds a zero out-of-vocabulary embedding, then one per hash in ``known``.
    """

    settings: NetworkSettings
    known: list[np.ndarray]
    tables: list[np.ndarray]
    weights: gru.Weights

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and word offset of each text's most toxic window."""
        words = _tokenize(texts)
        windows, offsets = _build_windows(words, self.settings)
        logits = self._logits(
            self._embed(self._bags(_extract_features(words.vocabulary))), windows
        )
        top_indices = _argmax_per_text(logits, offsets)
        scores = 1 / (1 + np.exp(-logits[top_indices].astype(np.float64)))
        last_start = np.maximum(words.counts - self.settings.window, 0)
        starts = np.minimum(
            (top_indices - offsets[:-1]) * self.settings.stride, last_start
        )
        return np.where(words.counts > 0, scores, 0.0), starts

    def _bags(self, features: list[_Bags]) -> list[_Bags]:
        indices = (
            pc.index_in(bag.rows, pa.array(hashes))
            for bag, hashes in zip(features, self.known)
        )
        return [
            _Bags(idx.fill_null(-1).to_numpy() + 1, bag.offsets)
            for idx, bag in zip(indices, features)
        ]

    def _embed(self, bags: list[_Bags]) -> np.ndarray:
        return np.concat(
            [bag.embed(table) for bag, table in zip(bags, self.tables)]
        ).T.copy()

    def _apply(self, embeddings: np.ndarray, windows: np.ndarray) -> gru.Activations:
        return gru.Activations.of(
            self.weights, embeddings.take(windows.T, axis=0).transpose(0, 2, 1)
        )

    def _logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
        return np.concat([self._apply(embeddings, batch).logits for batch in batches])


def _argmax_per_text(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of each text's highest-logit window, taking the first on ties."""
    max_logits = np.repeat(np.maximum.reduceat(logits, offsets[:-1]), np.diff(offsets))
    max_indices = np.flatnonzero(logits == max_logits)
    return max_indices[np.searchsorted(max_indices, offsets[:-1])]


def fit(
    texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float, settings: NetworkSettings
) -> ToxicityModel:
    """Train on labelled texts, where ``toxic_prior`` is the toxic fraction of the population.

    Labels apply to whole texts, so both the prediction and the gradient come from each text's most
    toxic window. If either class is missing, the model predicts the constant ``toxic_prior``.
    """
    rng = np.random.default_rng(settings.seed)
    words = _tokenize(texts)
    features = _extract_features(words.vocabulary)
    doc_freqs = _count_doc_frequencies(words, is_toxic)
    vocab_hashes, tables = zip(
        *(_init_embedding_table(bags, doc_freqs, settings) for bags in features)
    )
    weights = gru.init_weights(len(tables) * settings.embedding, settings.hidden, rng)
    model = ToxicityModel(settings, list(vocab_hashes), list(tables), weights)

    class_indices = np.flatnonzero(~is_toxic), np.flatnonzero(is_toxic)
    if all(map(len, class_indices)):
        trainer = _Trainer(model, model._bags(features))
        windows, offsets = _build_windows(words, settings)
        for step in range(settings.steps):
            batch = np.concat(
                [
                    rng.choice(indices, settings.batch_texts // 2)
                    for indices in class_indices
                ]
            )
            counts = offsets[batch + 1] - offsets[batch]
            batch_windows = windows[concat_ranges(offsets[batch], counts)]
            trainer.step(
                batch_windows, counts_to_offsets(counts), is_toxic[batch], step
            )
    else:
        weights["output"][:] = 0
    weights["output_bias"] += np.log(toxic_prior / (1 - toxic_prior))
    return model


def _count_doc_frequencies(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return each word's document frequency in non-toxic (row 0) and toxic (row 1) texts."""
    doc_freqs = np.zeros((2, len(words.vocabulary)))
    for label, codes in zip(is_toxic, np.split(words.codes, words.offsets[1:-1])):
        doc_freqs[int(label), codes] += 1
    return doc_freqs


def _init_embedding_table(
    bags: _Bags, doc_freqs: np.ndarray, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes that meet ``min_count`` and their initial embeddings.

    Each initial norm reflects the feature's association with toxic texts under a likelihood-ratio
    test. With zero initialization, the model would tend to overfit a few dozen toxic examples.
    """
    encoded = pa.array(bags.rows).dictionary_encode()
    feature_ids = encoded.indices.to_numpy()
    bag_sizes = np.diff(bags.offsets)
    counts = np.stack(
        [np.bincount(feature_ids, np.repeat(freqs, bag_sizes)) for freqs in doc_freqs]
    )
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / max(counts.sum(), 1)
    llr = (counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))).sum(
        axis=0
    )
    toxic_fraction = counts[1] / np.maximum(counts.sum(axis=0), 1)
    association = np.sqrt(np.maximum(llr, 0) * toxic_fraction) * (
        counts[1] > expected[1]
    )

    is_frequent = counts.sum(axis=0) >= settings.min_count
    table = np.zeros((settings.embedding, is_frequent.sum() + 1), np.float32)
    table[0, 1:] = (
        _MAX_INITIAL_NORM * association[is_frequent] / max(association.max(), 1)
    )
    return encoded.dictionary.to_numpy()[is_frequent], table


class _Trainer:
    """Trains the recurrent weights with Adam and the sparse embeddings with damped Adagrad."""

    def __init__(self, model: ToxicityModel, bags: list[_Bags]):
        self._model, self._bags = model, bags
        self._means = dict.fromkeys(model.weights, 0.0)
        self._squares = dict.fromkeys(model.weights, 0.0)
        self._usage = [
            np.full(table.shape[1], _EMBEDDING_DAMPING) for table in model.tables
        ]

    def step(
        self, windows: np.ndarray, offsets: np.ndarray, is_toxic: np.ndarray, step: int
    ) -> None:
        model = self._model
        bags, codes = self._narrow(windows)
        top_indices = _argmax_per_text(
            model._logits(model._embed(bags), codes), offsets
        )
        bags, codes = self._narrow(windows[top_indices])
        embeddings = model._embed(bags)
        activations = model._apply(embeddings, codes)
        d_logits = (gru.sigmoid(activations.logits) - is_toxic) / len(is_toxic)
        gradients, d_inputs = activations.gradients(d_logits)

        lr_decay = min(1, 2 * (1 - step / model.settings.steps))
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.999 * self._squares[name] + 0.001 * gradient**2
            mean = self._means[name] / (1 - 0.9 ** (step + 1))
            rms = np.sqrt(self._squares[name] / (1 - 0.999 ** (step + 1)))
            model.weights[name] -= lr_decay * _DENSE_LEARNING_RATE * mean / (rms + 1e-8)

        d_embeddings = np.zeros_like(embeddings)
        np.add.at(d_embeddings, codes.T, d_inputs.transpose(0, 2, 1))
        d_bags = np.split(d_embeddings.T, len(bags))
        for bag, d_bag, table, accumulator in zip(
            bags, d_bags, model.tables, self._usage
        ):
            rows, gradient = bag.spread(d_bag)
            accumulator[rows] += (gradient**2).mean(axis=0)
            table[:, rows] -= (
                lr_decay
                * _EMBEDDING_LEARNING_RATE
                * gradient
                / np.sqrt(accumulator[rows])
            )

    def _narrow(self, windows: np.ndarray) -> tuple[list[_Bags], np.ndarray]:
        """Return the bags for only the words in ``windows``, and the windows reindexed to match."""
        words, codes = np.unique(windows, return_inverse=True)
        return [bags.take(words) for bags in self._bags], codes.reshape(windows.shape)
