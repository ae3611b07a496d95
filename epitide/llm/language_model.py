"""A class-based bigram language model (Brown et al., 1992) for scoring documents.

A token's probability is P(class | previous class) * P(word | class). Text is ASCII-lowercased and
split on ASCII whitespace, and an end token is appended to each document. Every word in the corpus
is counted, has its own emission probability and is clustered by its own bigrams. An
out-of-vocabulary (OOV) word is assigned the most common class in its suffix bucket.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    shiftright,
    struct,
)

from epitide import files
from epitide.llm.batches import Words, counts_to_offsets, iter_text_slices
from epitide.llm.exchange import (
    BIGRAM_COUNTS_SCHEMA,
    Sharding,
    build_bigram_tiles,
    run_exchange_clustering,
    pack_uints,
    unpack,
)
from epitide.llm.frames import staged_job

END_TOKEN = ""

_SUFFIX_LENGTH = 3
_MAX_BROADCAST_WORD_BYTES = 64
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training settings.

    Attributes:
        classes: Number of word classes, including the end token's class.
        ending_groups: Number of suffix hash buckets used to assign classes to OOV words.
        passes: Number of exchange clustering passes.
        broadcast_words: Maximum number of words to broadcast. The rest are looked up with a join,
            so this only affects performance.
    """

    classes: int = 48
    ending_groups: int = 4096
    passes: int = 8
    broadcast_words: int = 250_000

    def __post_init__(self) -> None:
        if self.classes < 2 or self.ending_groups < 1:
            raise ValueError("a model needs two classes and an ending group")


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    Attributes:
        words: The ``count`` and ``class`` of every ``word`` seen in training.
        head: Broadcast subset of ``words`` holding the end token and the most frequent words.
        ending_classes: The class assigned to OOV words in each suffix bucket.
        transitions: Class-to-class transition counts.
        class_words: Number of distinct words in each class.
    """

    settings: ModelSettings
    words: DataFrame
    head: Broadcast
    ending_classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray

    @property
    def vocabulary(self) -> DataFrame:
        return self.words.select("word", "count")

    @property
    def tokens(self) -> int:
        return int(self.transitions.sum())

    def word_classes(self) -> DataFrame:
        """Return the vocabulary with each word's ``class``."""
        return self.words.select("word", "count", "class")

    def step_scores(self) -> np.ndarray:
        """Return OOV log10 probabilities by previous class (row) and current class (column).

        Transitions are interpolated with class frequencies using Witten-Bell smoothing. Each word
        counts as an extra novel event in its class, because the class was fitted to that word's
        bigrams: a class of singletons predicts them perfectly but does not generalize to new text.
        Emissions use add-one smoothing with one OOV word per class, so a word seen c times is
        c + 1 times as likely as the OOV word.
        """
        class_totals = self.transitions.sum(axis=0) + self.class_words + 1
        num_successors = np.maximum(
            (self.transitions > 0).sum(axis=1, keepdims=True), 1
        )
        smoothed = (
            self.transitions
            + (num_successors + self.class_words[:, None])
            * class_totals
            / class_totals.sum()
        )
        return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / class_totals)


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        counts_to_offsets(words.counts + 1),
    )


def train_class_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> ClassModel:
    """Count words and bigrams over all rows, including duplicates, and cluster the words."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens = _tokenize(batch["text"])
            yield pa.record_batch(
                {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
            )

    texts = docs.select("text")
    sc = docs.sparkSession.sparkContext
    with staged_job(docs.sparkSession) as job:
        partial_counts = texts.mapInArrow(count_words, "word string, count long")
        vocabulary, sharding = _rank_vocabulary(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        assignments, transitions = run_exchange_clustering(
            _count_word_bigrams(texts, vocabulary, sharding, settings),
            sharding,
            settings.classes,
            settings.passes,
        )
        # Force a sort-merge join: Spark estimates size from the files (a few bits per word) and
        # would otherwise broadcast the entire assignments table.
        words = vocabulary.join(assignments.hint("merge"), "unit")
        words = job.keep(words.withColumn("class", col("class").cast("long")), "words")
        frequent_words_bc = sc.broadcast(_collect_frequent_words(words, settings))
        suffix_classes, class_sizes = _compute_class_stats(words, settings)
    return ClassModel(
        settings, words, frequent_words_bc, suffix_classes, transitions, class_sizes
    )


def _rank_vocabulary(vocabulary: DataFrame) -> tuple[DataFrame, Sharding]:
    """Add each word's rank as ``unit``: the end token first, then by descending count."""
    sorted_vocabulary = vocabulary.orderBy(
        col("word") != END_TOKEN, desc("count"), "word"
    )
    with_ids = files.materialize(
        sorted_vocabulary.withColumn("unit", monotonically_increasing_id()), "ranks"
    )
    partition = shiftright("unit", _ROW_NUMBER_BITS).cast("int")
    partition_stats = sorted(
        with_ids.groupBy(partition).agg(count("*"), F.sum("count")).collect()
    )
    id_offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_words = 0
    total_tokens = 0
    for partition_id, num_words, num_tokens in partition_stats:
        id_offsets[partition_id] = (partition_id << _ROW_NUMBER_BITS) - total_words
        total_words = total_words + num_words
        total_tokens = total_tokens + num_tokens
    rank = col("unit") - lit(np.array(id_offsets))[partition]
    return with_ids.withColumn("unit", rank), Sharding.fitting(
        total_words, total_tokens
    )


def _collect_frequent_words(words: DataFrame, settings: ModelSettings) -> pa.Table:
    """Collect the end token and the most frequent words, excluding very long words."""
    short_words = words.filter(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    return (
        short_words.filter(col("unit") <= settings.broadcast_words)
        .toArrow()
        .sort_by("unit")
    )


def _encode_slices(
    docs: DataFrame,
    words: DataFrame,
    frequent_words_bc: Broadcast,
    settings: ModelSettings,
) -> DataFrame:
    """Dictionary-encode each slice of texts as one row, for use with ``_look_up``.

    ``codes`` indexes the broadcast words followed by the slice's remaining words, whose suffix
    buckets are in ``endings``. Only the latter are joined with ``words``; ``rare`` holds the matches.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens = _tokenize(batch["text"])
            vocab_indices = (
                pc.index_in(frequent_words_bc.value["word"], tokens.vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            codes = np.full(len(tokens.vocabulary), -1)
            codes[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
                vocab_indices >= 0
            )
            rare_words = tokens.vocabulary.filter(codes < 0)
            codes[codes < 0] = len(frequent_words_bc.value) + np.arange(len(rare_words))
            packed_fields = {
                "lengths": pack_uints(tokens.counts),
                "codes": pack_uints(codes[tokens.codes]),
                "endings": pack_uints(_compute_suffix_buckets(rare_words, settings)),
            }
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        [0, len(rare_words)], rare_words
                    ),
                    **{name: [value] for name, value in packed_fields.items()},
                }
            )

    slices = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches,
        "doc_ids array<long>, rare_words array<string>, lengths binary, codes binary, "
        "endings binary",
    )
    # Materialize so the generated IDs stay stable, even after executor loss.
    slices = files.materialize(
        slices.withColumn("slice", monotonically_increasing_id()), "codes"
    )
    fields = ["found", *words.drop("word").columns]
    rare_matches = (
        slices.select("slice", posexplode("rare_words").alias("found", "word"))
        .join(words.hint("shuffle_hash"), "word")
        .groupBy("slice")
        .agg(collect_list(struct(*fields)).alias("rare"))
    )
    joined = slices.drop("rare_words").join(rare_matches.hint("merge"), "slice", "left")
    return joined.withColumn("rare", coalesce("rare", array()))


def _compute_suffix_buckets(words: pa.Array, settings: ModelSettings) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    hashes = np.array(
        [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
        np.int64,
    )
    return (hashes % settings.ending_groups)[suffixes.indices.to_numpy()]


def _iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _look_up(
    encoded_slice: pa.StructScalar, frequent_words: pa.Table, field: str, default=0
) -> np.ndarray:
    """Return ``field`` for each word in a slice's dictionary, using ``default`` for OOV words."""
    rare_matches = encoded_slice["rare"].values
    values = np.full(len(unpack(encoded_slice["endings"])), default)
    values[rare_matches.field("found").to_numpy()] = rare_matches.field(
        field
    ).to_numpy()
    return np.concatenate([frequent_words[field].to_numpy(), values])


def _count_word_bigrams(
    texts: DataFrame, vocabulary: DataFrame, sharding: Sharding, settings: ModelSettings
) -> DataFrame:
    """Count word bigrams and return the materialized output of ``build_bigram_tiles``."""
    word_ids = vocabulary.select("word", "unit")
    frequent_words_bc = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(word_ids, settings)
    )

    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded_slice in _iter_slices(batches):
            codes = unpack(encoded_slice["codes"])
            # Each text's end token serves as the context for the next text's first token.
            yield sharding.tally(
                _look_up(encoded_slice, frequent_words_bc.value, "unit"),
                np.roll(codes, 1),
                codes,
            )

    with files.scratch_scope() as scope:
        slices = _encode_slices(
            texts.withColumn("doc_id", lit(None)), word_ids, frequent_words_bc, settings
        )
        tiles = scope.keep(
            build_bigram_tiles(
                slices.mapInArrow(count_bigrams, BIGRAM_COUNTS_SCHEMA), sharding
            ),
            "bigrams",
        )
    frequent_words_bc.unpersist()
    return tiles


def _compute_class_stats(
    words: DataFrame, settings: ModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most common class per suffix bucket and the number of distinct words per class.

    Empty buckets fall back to the class with the most words overall.
    """
    suffix_bucket = crc32(right("word", lit(_SUFFIX_LENGTH))) % settings.ending_groups
    counts = words.groupBy(suffix_bucket.alias("group"), "class").count().toArrow()
    count_matrix = np.zeros((settings.ending_groups, settings.classes))
    count_matrix[counts["group"].to_numpy(), counts["class"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    class_sizes = count_matrix.sum(axis=0)
    count_matrix[~count_matrix[:, 1:].any(axis=1)] = class_sizes
    return 1 + count_matrix[:, 1:].argmax(axis=1), class_sizes


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each row's log10 probability (``score``), ``perplexity`` and ``unigram_score``.

    ``unigram_score`` is a baseline: the log10 probability under an add-one smoothed unigram model.
    Frequent words use a map-side lookup; only rare words are joined with the vocabulary.

    Null or empty text is scored as a single end token, and long texts are not truncated. A model
    trained on empty input treats every word as OOV. Every row is scored, including duplicates and
    rows with a null ID. Empty input returns an empty result. Other columns are ignored.
    """
    frequent_words_bc = model.head
    suffix_classes = model.ending_classes
    step_scores = model.step_scores()
    unigram_denominator = model.tokens + model.class_words.sum() + 1

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded_slice in _iter_slices(batches):
            codes = unpack(encoded_slice["codes"])
            lengths = unpack(encoded_slice["lengths"]).astype(np.int64)
            fallback_classes = suffix_classes[unpack(encoded_slice["endings"])]
            classes = _look_up(
                encoded_slice, frequent_words_bc.value, "class", fallback_classes
            )[codes]
            counts = _look_up(encoded_slice, frequent_words_bc.value, "count")[codes]
            starts = counts_to_offsets(lengths)[:-1]
            log_count_sums = np.add.reduceat(np.log10(counts + 1), starts)
            step_score_sums = np.add.reduceat(
                step_scores[np.roll(classes, 1), classes], starts
            )
            yield pa.record_batch(
                {
                    "doc_id": encoded_slice["doc_ids"].values,
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "unigram_score": log_count_sums
                    - lengths * math.log10(unigram_denominator),
                    "score": log_count_sums + step_score_sums,
                }
            )

    with staged_job(docs.sparkSession) as job:
        scores = _encode_slices(
            docs, model.word_classes(), frequent_words_bc, model.settings
        ).mapInArrow(
            score_batches,
            "doc_id long, n_tokens long, n_known long, unigram_score double, score double",
        )
        perplexity = F.pow(10, -col("score") / col("n_tokens"))
        return job.keep(scores.withColumn("perplexity", perplexity), "scores")
