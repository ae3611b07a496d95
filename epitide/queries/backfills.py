"""Backfills that replay an entire source through its streaming job in several micro-batches.

Each returns the target table once the stream has caught up. Backfills without their own
reference SQL produce the same table as their batch counterpart.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epitide.files import scratch_scope
from epitide.model import CONFIRMED
from epitide.plans.national import build_national
from epitide.queries.common import INCREMENTAL_CUTOFF, split_reports, create_workspace
from epitide.queries.documents import (
    POSTED_ANNOTATIONS_SQL,
    POSTED_EXTERNAL_SOURCES_SQL,
    read_stored_documents,
)
from epitide.sources import RawSources, Warehouse
from epitide.streaming import jobs
from epitide.streaming.arrivals import replay_as_stream


def _replay_source(sources: RawSources, name: str) -> DataFrame:
    sources.check(name)
    return replay_as_stream(sources.read(name), name)


def national_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national table incrementally from a stream of reports."""
    sources, warehouse = create_workspace(spark, data_dir)
    with scratch_scope():
        reports = _replay_source(sources, "case_reports")
        jobs.stream_national_daily(reports, sources, warehouse).awaitTermination()
    return warehouse.national_daily.read()


def national_daily_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national table in batch, then apply a stream of corrections."""
    sources, warehouse = create_workspace(spark, data_dir)
    build_national(sources, warehouse)
    with scratch_scope():
        changes = _replay_source(sources, "report_changes")
        jobs.stream_corrections(changes, sources, warehouse).awaitTermination()
    return warehouse.national_daily.read()


def national_daily_upkeep(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = INCREMENTAL_CUTOFF
) -> DataFrame:
    """Build the national table as of ``cutoff``, then stream in later reports and corrections."""
    (sources, incremental_reports), warehouse = split_reports(
        spark, data_dir, cutoff
    ), Warehouse.scratch(spark)
    build_national(sources, warehouse)
    with scratch_scope():
        reports = replay_as_stream(incremental_reports, "case_reports")
        changes = _replay_source(sources, "report_changes")
        jobs.stream_upkeep(reports, changes, sources, warehouse).awaitTermination()
    return warehouse.national_daily.read()


def waves_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each country's waves incrementally from a stream of reports."""
    sources, warehouse = create_workspace(spark, data_dir)
    with scratch_scope():
        reports = _replay_source(sources, "case_reports").filter(
            col("case_type") == CONFIRMED
        )
        jobs.stream_waves(reports, sources, warehouse).awaitTermination()
    return warehouse.waves.read()


def enriched_cases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched confirmed cases incrementally from a stream of reports."""
    sources, warehouse = create_workspace(spark, data_dir)
    with scratch_scope():
        reports = _replay_source(sources, "case_reports")
        jobs.stream_enriched_cases(reports, sources, warehouse).awaitTermination()
    return warehouse.enriched_cases.read()


QUALITY_COUNTERS_SQL = """
    SELECT country_region, count(*) AS total_rows, min(date) AS earliest_date,
           max(date) AS latest_date, total_rows - count(date) AS null_date_rows,
           total_rows - count(case_type) AS null_case_type_rows,
           total_rows - count(cases) AS null_cases_rows,
           total_rows - count(fips) AS rows_missing_fips,
           count(*) FILTER (cases < 0) AS negative_case_rows
    FROM case_reports GROUP BY country_region"""


def quality_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country data quality counters incrementally from a stream of reports."""
    sources, warehouse = create_workspace(spark, data_dir)
    with scratch_scope():
        reports = _replay_source(sources, "case_reports")
        jobs.stream_quality_counters(reports, warehouse).awaitTermination()
    return warehouse.quality_counters.read()


def latest_indicators_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value of each indicator from a stream of observations."""
    sources, warehouse = create_workspace(spark, data_dir)
    with scratch_scope():
        jobs.stream_latest_indicators(
            _replay_source(sources, "indicators"), warehouse
        ).awaitTermination()
    return warehouse.latest_indicators.read()


POST_DESTINATIONS_SQL = f"""
    SELECT request_id, if(headline IS NULL, 'rejected', endpoint) AS destination, headline,
           written_by, received_at AS stored_at
    FROM api_requests LEFT JOIN (
        SELECT request_id, comment_text AS headline, author AS written_by
        FROM ({POSTED_ANNOTATIONS_SQL})
        UNION ALL SELECT request_id, title, added_by FROM ({POSTED_EXTERNAL_SOURCES_SQL})
    ) USING (request_id)
    WHERE endpoint IN ('annotations', 'external_sources')"""


def document_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of posts and return each destination: a collection or the rejects table."""
    sources, warehouse = create_workspace(spark, data_dir)
    with scratch_scope():
        jobs.stream_posts(
            _replay_source(sources, "api_requests"), warehouse
        ).awaitTermination()
    accepted = read_stored_documents(warehouse).select(
        col("origin_no").alias("request_id"),
        col("collection").alias("destination"),
        "headline",
        "written_by",
        "stored_at",
    )
    rejected = warehouse.rejected_posts.read().select(
        "request_id",
        lit("rejected").alias("destination"),
        col("received_at").alias("stored_at"),
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
