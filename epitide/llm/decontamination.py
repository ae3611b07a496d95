"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from epitide import files
from epitide.llm.frames import staged_job, exclude_by_row_key
from epitide.llm.positional_index import PositionalIndex, tokenize_for_index


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into sliding windows of ``window_words`` words; a shorter non-empty item yields one."""
    items = benchmark.select("item_id", tokenize_for_index().alias("words")).filter(
        size("words") > 0
    )
    last_start = greatest(size("words") - window_words + 1, lit(1))
    window_starts = items.withColumn("start", explode(sequence(lit(1), last_start)))
    windows = window_starts.select(
        "item_id", F.slice("words", "start", window_words).alias("words")
    )
    return windows.distinct().withColumn("phrase_id", xxhash64("words"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    hit_percent: int = 5,
    slop: int = 2,
) -> DataFrame:
    """Count the words in each document covered by a window of ``benchmark`` (``item_id``, ``text``).

    ``item_ids`` lists the items with an exact window match. A row is ``contaminated`` if exact
    matches cover at least ``hit_percent`` of its words. ``near_item_ids`` lists additional items
    for review: those with a window whose words all occur within ``slop`` of their expected positions.

    Null and empty texts in either input have no words and never count as contamination. Long texts
    are indexed without truncation. An item with a null id contributes hits but is not listed, and
    duplicate items count once. Every input row yields one output row, including duplicates and
    rows with a null id; empty input yields empty output. Other columns are ignored.
    """
    with staged_job(docs.sparkSession) as job:
        windows = files.materialize(
            build_benchmark_windows(benchmark, window_words), "windows"
        )
        index = PositionalIndex.build(
            docs, windows.select(explode("words").alias("word"))
        )
        matches = index.search(windows.select("phrase_id", "words").distinct(), slop)

        is_exact = col("distance") == 0
        span = array("start", col("start") + col("length") - 1)
        matches_by_doc = (
            matches.join(windows.select("phrase_id", "item_id"), "phrase_id")
            .groupBy("row_key")
            .agg(
                collect_set(when(is_exact, span)).alias("spans"),
                collect_set(when(is_exact, col("item_id"))).alias("exact"),
                collect_set("item_id").alias("near"),
            )
        )
        hit_positions = flatten(
            transform("spans", lambda span: sequence(span[0], span[1]))
        )
        near_only_ids = array_except("near", "exact")
        doc_stats = (
            index.lengths()
            .join(matches_by_doc, "row_key", "left")
            .select(
                "row_key.doc_id",
                "n_words",
                zeroifnull(array_size(array_distinct(hit_positions)))
                .cast("long")
                .alias("n_hit"),
                sort_array(coalesce("exact", array())).alias("item_ids"),
                sort_array(coalesce(near_only_ids, array())).alias("near_item_ids"),
                "row_key",
            )
        )
        hit_count = col("n_hit")
        is_contaminated = (hit_count > 0) & (
            100 * hit_count >= hit_percent * col("n_words")
        )
        return job.keep(
            doc_stats.withColumn("contaminated", is_contaminated), "contamination"
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return exclude_by_row_key(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )
