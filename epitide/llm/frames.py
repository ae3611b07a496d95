"""Helpers for joining results back to source rows and limiting a job's intermediate data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from epitide import files

_JOB_SETTINGS = {
    # Steps pass data through tables in the shared directory, so recovery never needs the shuffle
    # files of a completed step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows contain full documents, and both the executor and its Python worker hold each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

MAX_BROADCAST_ROWS = 1_000_000

ROW_KEY_FIELD = "row_key struct<doc_id: long, text_hash: long>"


def row_key() -> Column:
    """Build a composite join key from the document id and a hash of its text.

    Unlike the id alone, it distinguishes texts with null or duplicate ids and is null-safe in joins.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("row_key")


def exclude_by_row_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``rejected``, preserving all columns.

    Materialize ``rejected`` first: it is counted to decide whether a broadcast join can avoid
    shuffling the documents.
    """
    return _join_on_row_key(docs, rejected, "left_anti").select("row.*")


def select_distinct_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` in the materialized ``keys``, preserving all columns."""
    return (
        _join_on_row_key(docs, keys, "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(keys.select("row_key"), keys.count()), "row_key", how
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` to avoid a shuffle if its row count is small. Assumes a few numeric columns."""
    return broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


@contextmanager
def staged_job(spark: SparkSession) -> Iterator[files.ScratchScope]:
    """Open a scratch scope with shuffle file cleanup after each step and small Arrow batches."""
    original_settings = {name: spark.conf.get(name) for name in _JOB_SETTINGS}
    _set_spark_conf(spark, _JOB_SETTINGS)
    try:
        with files.scratch_scope() as scope:
            yield scope
    finally:
        _set_spark_conf(spark, original_settings)


def _set_spark_conf(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
