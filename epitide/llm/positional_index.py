"""A positional inverted index, stored and searched with Spark's built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from epitide import files
from epitide.llm.columns import ascii_lower, text_or_empty, split_on_separators
from epitide.llm.frames import broadcast_if_small, row_key
from epitide.operators.joins import lookup_join

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# End-of-text sentinel, safe because words are never empty. Its position equals the word count.
_END_TOKEN = ""

_POSITIONS_PER_BLOCK = 32
_CANDIDATE_KEY = ["phrase_id", "row_key", "start"]


def tokenize_for_index() -> Column:
    """Split ``text`` into words, lowercasing A-Z and treating ASCII punctuation as a separator."""
    return split_on_separators(ascii_lower(text_or_empty()), _SEPARATORS)


@dataclass(frozen=True)
class PositionalIndex:
    """An index of postings, each with ``term`` (64-bit word hash), ``row_key`` and ``position``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Materialize postings for all words, or only those in a vocabulary's ``word`` column."""
        words = posexplode(array_append(tokenize_for_index(), _END_TOKEN)).alias(
            "position", "word"
        )
        tokens = docs.select(row_key(), "text").select("row_key", words)
        postings = tokens.select(xxhash64("word").alias("term"), "row_key", "position")
        if vocabulary is not None:
            end_token_df = docs.sparkSession.range(1).select(lit(_END_TOKEN))
            terms = (
                vocabulary.select("word")
                .union(end_token_df)
                .select(xxhash64("word").alias("term"))
            )
            terms = files.materialize(terms.distinct(), "terms")
            postings = postings.join(
                broadcast_if_small(terms, terms.count()), "term", "left_semi"
            )
        return cls(files.materialize(postings, "postings"))

    def lengths(self) -> DataFrame:
        """Return ``row_key`` and ``n_words`` for every indexed row."""
        end_postings = self.postings.filter(col("term") == xxhash64(lit(_END_TOKEN)))
        return end_postings.select(
            "row_key", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find phrases (``phrase_id``, ``words``), returning ``row_key``, ``start``, ``distance``.

        A phrase's rarest word determines its candidate start positions. A candidate matches if
        every word is within ``slop`` of its expected position. ``distance`` is the largest such
        deviation, so 0 means an exact match.

        The posting lists of the two rarest words are intersected first, so the long lists of
        common words are only needed for the few remaining documents.
        """
        terms = files.materialize(self._ranked_terms(phrases), "phrase-terms")
        term_count = terms.count()
        rank = col("rank")

        rarest = broadcast_if_small(terms.filter(rank == 1), term_count)
        start = col("position") - col("offset")
        candidates = self.postings.join(rarest, "term").withColumn("start", start)

        second_rarest = terms.filter(rank == least(lit(2), "length"))
        second_postings = self.postings.join(
            broadcast_if_small(second_rarest, term_count), "term", "semi"
        )
        candidates = _find_nearby_postings(
            candidates,
            broadcast_if_small(second_rarest, term_count),
            second_postings,
            slop,
        )
        candidates = files.materialize(
            candidates.select(*_CANDIDATE_KEY).distinct(), "places"
        )

        candidate_docs = files.materialize(
            candidates.select("row_key.doc_id").distinct(), "documents"
        )
        candidate_docs = broadcast_if_small(candidate_docs, candidate_docs.count())
        join_condition = col("row_key.doc_id").eqNullSafe(col("doc_id"))
        candidate_postings = self.postings.join(candidate_docs, join_condition, "semi")
        return (
            _find_nearby_postings(
                candidates,
                broadcast_if_small(terms, term_count),
                candidate_postings,
                slop,
            )
            .groupBy(*_CANDIDATE_KEY, "length", "offset")
            .agg(F.min("shift").alias("shift"))
            .groupBy(*_CANDIDATE_KEY, "length")
            .agg(count("*").alias("found"), F.max("shift").alias("distance"))
            .filter(col("found") == col("length"))
            .drop("found")
        )

    def _ranked_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and frequency ``rank``, rarest first."""
        words = posexplode("words").alias("offset", "word")
        terms = phrases.select("phrase_id", size("words").alias("length"), words)
        frequencies = self.postings.groupBy("term").count()
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        hashed_terms = terms.withColumn("term", xxhash64("word"))
        terms_with_counts = lookup_join(hashed_terms, frequencies, "term", "left")
        return terms_with_counts.withColumn(
            "rank", row_number().over(frequency_window)
        ).drop("word", "count")


def _find_nearby_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return postings within ``slop`` of each term's expected position, with their ``shift``.

    The join key includes a position block so that a common word in a long text is not paired with
    every candidate.
    """

    def to_block(position: Column) -> Column:
        return floor(position / _POSITIONS_PER_BLOCK)

    expected_position = col("start") + col("offset")
    blocks = explode(
        sequence(to_block(expected_position - slop), to_block(expected_position + slop))
    )
    expected_terms = (
        candidates.select(*_CANDIDATE_KEY)
        .join(terms, "phrase_id")
        .withColumn("block", blocks)
    )
    binned_postings = postings.withColumn("block", to_block(col("position")))
    joined = expected_terms.join(binned_postings, ["row_key", "term", "block"])
    with_shift = joined.withColumn("shift", F.abs(col("position") - expected_position))
    return with_shift.filter(col("shift") <= slop)
