"""Streaming file ingestion with exactly-once micro-batch processing."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epitide import files
from epitide.sources import Warehouse
from epitide.sources.schemas import SOURCES


def read_parquet_stream(
    spark: SparkSession, input_dir: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the source's declared schema."""
    reader = spark.readStream.schema(SOURCES[source])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay_as_stream(df: DataFrame, source: str, batches: int = 3) -> DataFrame:
    """Write source rows to scratch files and stream them in at least ``batches`` micro-batches.

    Spark cannot split a file across micro-batches. If a directory already has many files, skip
    the copy and pass it to ``read_parquet_stream``.
    """
    if batches < 2:
        raise ValueError(f"batches must be at least 2: {batches!r}")
    spark = df.sparkSession
    scratch_dir = files.create_scratch_dir(spark, source).path
    df.write.option("maxRecordsPerFile", -(-df.count() // batches)).parquet(scratch_dir)
    file_count = len(spark.read.schema(df.schema).parquet(scratch_dir).inputFiles())
    return read_parquet_stream(
        spark, scratch_dir, source, max(file_count // batches, 1)
    )


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, update_id)`` per micro-batch, checkpointing in the warehouse.

    A batch replayed after a restart gets the same ID, so tables can deduplicate it. ``every`` is
    the trigger interval, such as '1 hour'; if omitted, the query stops once it has caught up.
    """
    checkpoint = warehouse.path(f"_checkpoints/{checkpoint_name}")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(warehouse.spark, f"{checkpoint}/metadata")
        )["id"]
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()
