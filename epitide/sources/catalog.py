"""Helpers for registering, querying and describing tables in the Spark catalog."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, lower, struct

from epitide import files
from epitide.sources.raw import RawSources


def register_sources(sources: RawSources, names: Iterable[str]) -> None:
    """Register sources as temporary views, using the schemas inferred from their files."""
    for name in names:
        sources.read_as_stored(name).createOrReplaceTempView(name)


def publish(
    df: DataFrame, database: str, table: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write a snapshot and register it as a catalog view, creating the database if needed.

    The view switches to the new snapshot only after the write completes. Previous snapshots
    remain in the database directory for queries that are still reading them.

    Files are range-partitioned and sorted by ``sort_by`` to enable data skipping on those columns.
    """
    spark = df.sparkSession
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    snapshot_dir = files.WorkFolder(
        spark, spark.catalog.getDatabase(database).locationUri, table
    )
    snapshot_dir.fill(df.write.parquet)
    view_name = f"{_quote_identifier(database)}.{_quote_identifier(table)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{_quote_identifier(snapshot_dir.path)}"
    )
    return spark.table(view_name)


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def run_parameterized_query(
    spark: SparkSession, statement: str, **params: object
) -> DataFrame:
    """Run SQL with ``:name`` placeholders for values and ``{name}`` for DataFrames.

    Values are bound rather than interpolated into the SQL, and the caller's views are unaffected.
    """
    df_params = {
        name: value for name, value in params.items() if isinstance(value, DataFrame)
    }
    value_params = {
        name: value for name, value in params.items() if name not in df_params
    }
    return spark.sql(statement, value_params, **df_params)


def list_tables(
    spark: SparkSession, like: str = "%", database: str | None = None
) -> DataFrame:
    """List the names of views and database tables that match a case-insensitive LIKE pattern."""
    database_name = database or spark.catalog.currentDatabase()
    tables_df = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database_name})
    names_df = tables_df.select(lower("tableName").alias("table_name"))
    return names_df.filter(col("table_name").ilike(like))


def describe_sources(
    sources: RawSources, names: Sequence[str], like: str = "%"
) -> DataFrame:
    """Register sources and return one row per column for those whose name matches ``like``."""
    spark = sources.spark
    register_sources(sources, names)
    matching_names = {row["table_name"] for row in list_tables(spark, like).collect()}
    columns_df = reduce(
        DataFrame.unionByName, (describe_table(spark, name) for name in names)
    )
    return columns_df.filter(col("table_name").isin(matching_names))


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return each column's position and data type, along with the table or view's row count."""
    df = spark.table(name)
    column_structs = [
        struct(
            lit(column.lower()).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    count_df = df.agg(count("*").alias("row_count"))
    return count_df.select(
        lit(name).alias("table_name"), inline(array(*column_structs)), "row_count"
    )
