"""Readers and writers for directories of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json, when

from epitide import files
from epitide.functions.numbers import is_finite

# Spark's default format only has millisecond precision.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def to_json_records(rows: DataFrame) -> DataFrame:
    """Serialise each row as a JSON object, including null fields.

    NaN and infinity become null because JSON cannot represent them.
    """
    float_cols = [
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    ]
    finite_exprs = {name: when(is_finite(col(name)), col(name)) for name in float_cols}
    options = {"ignoreNullFields": "false", "timestampNTZFormat": _TIMESTAMP_FORMAT}
    return rows.withColumns(finite_exprs).select(
        to_json(struct("*"), options).alias("record")
    )


def write_records(rows: DataFrame, path: str) -> None:
    """Write the output of ``to_json_records`` as JSON Lines, overwriting the previous export."""
    files.replace_dir(rows.sparkSession, path, to_json_records(rows).write.text)


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return the parsed fields of each JSON line, followed by the raw line as ``record``."""
    lines_df = spark.read.text(path).select(col("value").alias("record"))
    parsed_record = from_json("record", schema, {"mode": "FAILFAST"})
    return lines_df.select(parsed_record.alias("fields"), "record").select(
        "fields.*", "record"
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write nested documents as JSON without null fields, overwriting the previous export."""
    writer = documents.write.options(
        timestampNTZFormat=_TIMESTAMP_FORMAT, ignoreNullFields=True
    )
    files.replace_dir(documents.sparkSession, path, writer.json)


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON documents; fields not in the schema are dropped and missing fields are null."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
