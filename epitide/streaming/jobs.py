"""Streaming jobs, each of which starts and returns a streaming query.

Reports can arrive years late, which rules out a watermark, so a streaming aggregation would hold
a copy of the entire table in executor state. Instead, each micro-batch is aggregated independently
and appended to the stored table, which is the only state. Appends never rewrite existing rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from epitide.model import CONFIRMED, NATIONAL_KEY
from epitide.operators import enrichment, quality, rollup, validation
from epitide.plans.documents import store_posts
from epitide.plans.enrichment import load_indicators_by_code
from epitide.plans.refresh import refresh_tables
from epitide.plans.waves import build_flags, build_waves
from epitide.sources import RawSources, Warehouse
from epitide.sources.tables import Table
from epitide.streaming.arrivals import for_each_batch

# Spark does not prune columns through foreachBatch, so each job selects its input columns first.
_ROLLUP_INPUT_COLUMNS = (*NATIONAL_KEY, "iso3166_1", "cases", "difference")


def stream_national_daily(
    reports: DataFrame,
    sources: RawSources,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest incoming reports into the national table and its existing downstream tables."""
    warehouse.national_daily.create_if_absent()

    def process_batch(batch_df: DataFrame, update_id: str) -> None:
        refresh_tables(sources, warehouse, reports=batch_df, update_id=update_id)

    return for_each_batch(reports, warehouse, "national_daily", process_batch, every)


def stream_waves(
    reports: DataFrame,
    sources: RawSources,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Create or backfill the waves table if it is missing, then start ``stream_national_daily``."""
    if not warehouse.national_daily.exists():
        warehouse.waves.create_if_absent()
    elif not warehouse.waves.exists():
        build_flags(warehouse.national_partitions(CONFIRMED), warehouse)
        build_waves(warehouse)
    return stream_national_daily(reports, sources, warehouse, every)


def stream_corrections(
    changes: DataFrame,
    sources: RawSources,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Apply incoming corrections to a national table built from ``sources``."""

    def process_batch(batch_df: DataFrame, _update_id: str) -> None:
        refresh_tables(sources, warehouse, changes=batch_df)

    return for_each_batch(changes, warehouse, "corrections", process_batch, every)


def stream_upkeep(
    reports: DataFrame,
    changes: DataFrame,
    sources: RawSources,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest reports and corrections in one query so that the tables have a single writer."""

    def process_batch(batch_df: DataFrame, update_id: str) -> None:
        batch_reports_df = batch_df.filter(isnull("op")).select(*reports.columns)
        batch_changes_df = batch_df.filter(isnotnull("op")).select(*changes.columns)
        refresh_tables(
            sources, warehouse, batch_reports_df, batch_changes_df, update_id
        )

    combined_df = reports.unionByName(changes, allowMissingColumns=True)
    return for_each_batch(combined_df, warehouse, "upkeep", process_batch, every)


def stream_enriched_cases(
    reports: DataFrame,
    sources: RawSources,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest reports into a standalone enriched table, resolving each row's area by country code.

    Raises ``FileExistsError`` if a national table exists, as enriched cases then derive from it.
    """
    if warehouse.national_daily.exists():
        raise FileExistsError(
            "the enriched cases follow this warehouse's national table"
        )
    sources.check("vaccinations", "geo_index", "indicators")
    vaccinations_df = sources.read("vaccinations")
    indicators_df = warehouse.save("figures_by_code", load_indicators_by_code(sources))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        daily_df = rollup.filter_confirmed_daily(rollup.national_daily(batch_df))
        return enrichment.enrich_cases(daily_df, vaccinations_df, indicators_df)

    confirmed_df = reports.filter(col("case_type") == CONFIRMED).select(
        *_ROLLUP_INPUT_COLUMNS
    )
    process_batch = _make_append_handler(warehouse.enriched_cases, aggregate_batch)
    return for_each_batch(
        confirmed_df, warehouse, "enriched_cases", process_batch, every
    )


def stream_quality_counters(
    reports: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the per-country data quality counters from incoming reports."""
    input_df = reports.select(*NATIONAL_KEY, "fips", "cases")
    process_batch = _make_append_handler(
        warehouse.quality_counters, quality.quality_counters
    )
    return for_each_batch(input_df, warehouse, "quality_counters", process_batch, every)


def stream_latest_indicators(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest observation per area and variable, regardless of arrival order."""
    process_batch = _make_append_handler(
        warehouse.latest_indicators, enrichment.latest_indicators
    )
    return for_each_batch(
        observations, warehouse, "latest_indicators", process_batch, every
    )


def stream_posts(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write each post to its collection or to ``rejected_posts``. IDs make replays idempotent."""

    def process_batch(batch_df: DataFrame, _update_id: str) -> None:
        store_posts(batch_df, warehouse)

    return for_each_batch(
        validation.validate_posts(requests), warehouse, "posts", process_batch, every
    )


def _make_append_handler(
    table: Table, aggregate_batch: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, str], None]:
    """Return a handler that aggregates each micro-batch and appends the result to ``table``."""
    table.create_if_absent()
    return lambda batch_df, update_id: table.append(
        aggregate_batch(batch_df), update_id
    )
