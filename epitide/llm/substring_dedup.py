"""Substring deduplication across a corpus, using suffix automata built on reference shards.

The corpus is matched against itself, so comparing every document with every shard would take
quadratic time. Instead, each word window is mapped to an anchor shared by identical windows, and
each anchor to the corpus section where it first occurs: its reference shard. Text whose anchors
are all unique skips matching. Hashes are only used for routing; matching compares the actual words.

Automata for the hot (most duplicated) shards are broadcast and matched map-side. All other passages
are shuffled by shard. A skewed shard is split into parts, and the passages left unmatched within
each part are matched again in another pass.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    flatten,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from epitide import files
from epitide.llm.columns import (
    WHITESPACE_CHARS,
    find_span_gaps,
    text_or_empty,
    split_on_separators,
)
from epitide.llm.frames import ROW_KEY_FIELD, row_key, staged_job
from epitide.llm.passages import (
    group_windows_by_anchor,
    to_record_batches,
    split_into_passages,
    match_passages,
)
from epitide.llm.suffix_automaton import SuffixAutomaton

_PASSAGE_FIELDS = f"{ROW_KEY_FIELD}, shard long, start int, end int, text string"
_MAX_BROADCAST_SHARD_BYTES = 32 * 2**10


@dataclass(frozen=True)
class Sharding:
    """Sharding settings. These affect performance only, not results.

    Attributes:
        section_words: Number of words in the document section that forms one reference shard.
        copies_per_part: Threshold for splitting a shard, as the amount of text in this many copies
            of its section with every window counted separately. This bounds the automaton size, and
            is the factor by which each additional pass shrinks a split shard.
        broadcast_shards: Maximum number of automata to broadcast, each for at most 32 KiB of text.
    """

    section_words: int = 512
    copies_per_part: int = 10
    broadcast_shards: int = 100

    def __post_init__(self) -> None:
        if self.section_words < 1 or self.copies_per_part < 2:
            raise ValueError(
                "section_words must be positive and copies_per_part at least 2"
            )


def find_repeated_spans(
    docs: DataFrame, window: int = 20, sharding: Sharding = Sharding()
) -> DataFrame:
    """Return word spans (``row_key``, ``start``, ``end``) covering previously seen windows."""
    if window < 1:
        raise ValueError(f"window must be positive: {window!r}")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        row_key(), lit(0).alias("start"), "text"
    )
    with staged_job(docs.sparkSession) as job:
        runs, anchor_shards = _assign_runs_to_shards(
            texts, window, max(2 * window // 5, 1), sharding
        )
        references = _build_hot_shard_references(texts, anchor_shards, window, sharding)
        spans, unresolved = _match_within_shards(
            texts, runs, references, window, sharding
        )
        while not unresolved.isEmpty():
            runs, _ = _assign_runs_to_shards(unresolved, window, window, sharding)
            new_spans, unresolved = _match_within_shards(
                unresolved, runs, {}, window, sharding
            )
            spans = spans.union(new_spans)
        return job.keep(spans, "repeated-spans")


def _assign_runs_to_shards(
    texts: DataFrame, window: int, ngram_size: int, sharding: Sharding
) -> tuple[DataFrame, DataFrame]:
    """Assign a shard to each run of windows whose anchor occurs more than once.

    Returns the runs for each text and the anchor-to-shard mapping.
    """
    anchors = texts.mapInArrow(
        lambda batches: group_windows_by_anchor(batches, window, ngram_size),
        f"anchor long, {ROW_KEY_FIELD}, start int, offset int, windows int",
    )
    anchors = files.materialize(anchors, "anchors")
    doc_id = col("row_key.doc_id")
    section = _section_index(col("start") + col("offset"), sharding)
    anchor_shards = anchors.groupBy("anchor").agg(
        count("*").alias("count"),
        F.min(doc_id).alias("doc_id"),
        min_by("row_key.text_hash", doc_id).alias("text_hash"),
        min_by(section, doc_id).alias("section"),
    )
    anchor_shards = anchor_shards.withColumn(
        "shard", xxhash64("doc_id", "text_hash", "section")
    )
    anchor_shards = files.materialize(anchor_shards.filter(col("count") > 1), "owners")
    runs = (
        anchors.join(anchor_shards.select("anchor", "shard"), "anchor")
        .groupBy("row_key", "start")
        .agg(
            sort_array(collect_set(struct("offset", "windows", "shard"))).alias("runs")
        )
    )
    return files.materialize(runs, "runs"), anchor_shards


def _section_index(position: Column, sharding: Sharding) -> Column:
    return (position / sharding.section_words).cast("int")


def _build_hot_shard_references(
    texts: DataFrame, anchor_shards: DataFrame, window: int, sharding: Sharding
) -> dict[int, dict]:
    shard_counts = anchor_shards.groupBy("shard", "doc_id", "section").agg(
        F.sum("count").alias("demand")
    )
    hot_shards = shard_counts.orderBy(desc("demand"), "shard").limit(
        sharding.broadcast_shards
    )
    first_word = col("section") * sharding.section_words + 1
    words = F.slice(
        split_on_separators(col("text")),
        first_word,
        sharding.section_words + 2 * window,
    )
    shard_texts = (
        texts.select("row_key.doc_id", "text")
        .join(broadcast(hot_shards), "doc_id")
        .groupBy("shard", "doc_id")
        .agg(F.max(array_join(words, " ")).alias("text"))
        .filter(octet_length("text") <= _MAX_BROADCAST_SHARD_BYTES)
    )
    references = {}
    for shard, doc_id, text in shard_texts.collect():
        automaton = SuffixAutomaton()
        automaton.add(text.encode().split())
        references[shard] = {"doc_id": doc_id, "automaton": vars(automaton)}
    return references


def _match_within_shards(
    texts: DataFrame, runs: DataFrame, references: dict, window: int, sharding: Sharding
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans, and the passages from split shards that need another pass."""
    broadcast_refs = texts.sparkSession.sparkContext.broadcast(references)
    section_words = sharding.section_words
    passages = texts.join(runs, ["row_key", "start"]).mapInArrow(
        lambda batches: to_record_batches(
            split_into_passages(batches, window, section_words, broadcast_refs.value)
        ),
        _PASSAGE_FIELDS,
    )
    passages = files.materialize(passages, "passages")
    broadcast_refs.destroy()

    is_unresolved = col("text").isNotNull()
    words_per_part = sharding.copies_per_part * section_words * window
    n_parts = ceil(F.sum(col("end") - col("start")) / words_per_part).alias("parts")
    skewed_shards = (
        passages.filter(is_unresolved)
        .groupBy("shard")
        .agg(n_parts)
        .filter(col("parts") > 1)
    )
    salt = pmod(xxhash64("row_key", _section_index(col("start"), sharding)), "parts")
    matched = (
        passages.filter(is_unresolved)
        .join(files.materialize(skewed_shards, "split-shards"), "shard", "left")
        .withColumn("part", salt)
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "row_key", "start")
        .mapInArrow(
            lambda batches: to_record_batches(match_passages(batches, window)),
            _PASSAGE_FIELDS,
        )
    )
    matched = files.materialize(matched, "matches")
    spans = (
        passages.union(matched).filter(~is_unresolved).select("row_key", "start", "end")
    )
    return spans, matched.filter(is_unresolved).select("row_key", "start", "text")


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, sharding: Sharding = Sharding()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    An earlier occurrence has a smaller id or starts earlier in the same text. Windows are matched
    against the input, so the first occurrence is always kept unless a duplicate overlaps it.
    ``spans`` holds the maximal removed word ranges. Retained words keep their trailing whitespace.

    Null and empty texts have no words and are unchanged; long texts are matched in full. Rows with
    a null id cannot be ordered, so they are unchanged and do not affect other rows. Duplicate rows
    count as one document, but each is returned. Different texts with the same id are ordered by
    hash. Empty input produces empty output. Other columns are ignored.
    """

    def drop_empty_spans(spans: Column) -> Column:
        return F.filter(spans, lambda span: span["start"] < span["end"])

    def span_length(span: Column) -> Column:
        return span["end"] - span["start"]

    repeated_spans = find_repeated_spans(docs, window, sharding)
    repeated_spans = repeated_spans.groupBy("row_key").agg(
        collect_set(struct("start", "end")).alias("found")
    )
    word_pattern = lit(f"[^{WHITESPACE_CHARS}]++[{WHITESPACE_CHARS}]*+")
    words, n_words = col("words"), size("words")
    docs_with_spans = (
        docs.select(row_key(), "text")
        .join(repeated_spans, "row_key", "left")
        .withColumn("words", regexp_extract_all(text_or_empty(), word_pattern, 0))
        .withColumn("found", sort_array(coalesce("found", array())))
        .withColumn("kept", drop_empty_spans(find_span_gaps(col("found"), n_words)))
        .withColumn("spans", drop_empty_spans(find_span_gaps(col("kept"), n_words)))
    )
    retained_words = flatten(
        transform(
            "kept", lambda span: F.slice(words, span["start"] + 1, span_length(span))
        )
    )
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span_length(span)
    )
    return docs_with_spans.select(
        "row_key.doc_id",
        n_words.cast("long").alias("n_words"),
        n_removed.alias("n_removed"),
        "spans",
        when(size("spans") > 0, array_join(retained_words, ""))
        .otherwise(col("text"))
        .alias("text"),
    )
