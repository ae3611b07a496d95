"""Clean raw documents and pack them into training sequences using ``epitide.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the
last preserves its input columns, including extra ones, and empty input produces empty output.

    spark-submit corpus_pipeline.py /data/corpus /data/packed
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from epitide import files
from epitide.llm import decontamination, near_duplicates, packing, pii, quality_rules
from epitide.llm.frames import staged_job
from epitide.llm.queries import read_table
from epitide.session import get_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality_rules.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    Rows with no words or no id are retained, and identical rows are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap; retain documents with no words."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, preserving all rows and null texts."""
    return pii.redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position; null text yields only the EOS id."""
    chunks_df = packing.tokenize_into_chunks(docs)
    packed_df = packing.pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with staged_job(spark) as pipeline_scope:
        for name, stage in cleaning_stages:
            with files.scratch_scope() as stage_scope:
                docs = stage_scope.keep(stage(spark, docs, sf_dir), name)
        return pipeline_scope.keep(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("source", help="folder with documents, labels and benchmark")
    parser.add_argument("target", help="new folder for the packed sequences")
    args = parser.parse_args()
    with files.scratch_scope():
        packed_df = run(get_session("corpus-pipeline"), args.source)
        packing.assemble_sequences(packed_df).write.parquet(args.target)


if __name__ == "__main__":
    main()
