"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``.

Each query reads full tables from ``<data_dir>/<name>.parquet``. Large operator outputs are
reported as a digest, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from epitide.llm import (
    decontamination,
    html_extraction,
    language_model,
    near_duplicates,
    packing,
    pii,
    quality_rules,
    substring_dedup,
    toxicity,
)
from epitide.llm.columns import text_or_empty
from epitide.llm.pii_labelers import HIGH_CONFIDENCE_PATTERNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the holdout fold, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-type counts and a digest of high-confidence ones."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def get_pattern_spans(*kinds: str) -> Column:
        return F.filter(
            "spans", lambda span: span["is_certain"] & span["kind"].isin(*kinds)
        )

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(get_pattern_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_PATTERNS
        ),
        sha2(serialize_spans(get_pattern_spans(*HIGH_CONFIDENCE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity over three-word shingles."""
    settings = near_duplicates.SimilaritySettings(shingle_words=3, percent=85)
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, settings).drop("row_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's placement."""
    chunks = packing.tokenize_into_chunks(read_table(spark, data_dir, "documents"))
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and a digest of matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(4))
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, train_labels)
    ).select(
        "doc_id",
        held_out(4).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "window_start",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and result under cutoffs calibrated per language."""
    evaluated = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and report words removed and a digest of each remaining text."""
    deduplicated = substring_dedup.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = regexp_replace(text_or_empty(), r"\s(?:\s++|(?<! ))", " ")
    digest = sha2(trim(normalized_text), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.train_class_model(docs.filter(~held_out(7)))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))
