"""Analyze a query log to compare the cost of querying the national rollup and the raw reports."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, substring, when

from epitide.operators.ranking import top_n

_QUERY_PREVIEW_LENGTH = 60


def find_case_statements(
    query_log: DataFrame,
    rollup_table: str = "national_daily_cases",
    raw_table: str = "case_reports",
) -> DataFrame:
    """Find statements that query daily totals and label their ``access_path`` 'rollup' or 'raw'.

    Table names are matched case-insensitively anywhere in the query text. As in SQL LIKE, an
    underscore matches any single character.
    """

    def query_contains(phrase: str) -> Column:
        return col("query_text").rlike("(?is)" + re.escape(phrase).replace("_", "."))

    is_raw_aggregation = query_contains("group by date") & query_contains(raw_table)
    access_path = when(query_contains(rollup_table), "rollup").when(
        is_raw_aggregation, "raw"
    )
    return query_log.withColumn("access_path", access_path).filter(
        col("access_path").isNotNull()
    )


def get_latest_statements(statements: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` latest statements with their cost metrics and a query text preview."""
    summaries = statements.select(
        "query_id",
        "bytes_scanned",
        col("total_elapsed_time").alias("elapsed_ms"),
        substring("query_text", 1, _QUERY_PREVIEW_LENGTH).alias("query_start"),
        "start_time",
    )
    return top_n(summaries, [desc("start_time"), "query_id"], n).drop("start_time")


def compare_query_costs(statements: DataFrame) -> DataFrame:
    """Aggregate bytes scanned and elapsed time per access path."""
    return statements.groupBy("access_path").agg(
        count("*").alias("query_count"),
        F.sum("bytes_scanned").alias("total_bytes_scanned"),
        avg("bytes_scanned").alias("mean_bytes_scanned"),
        avg("total_elapsed_time").alias("mean_elapsed_ms"),
    )
