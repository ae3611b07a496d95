"""Build all derived tables in a single resumable run."""

import logging
import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from epitide import files
from epitide.model import CONFIRMED, COUNTRY_KEY
from epitide.operators.documents import COLLECTION_SPECS
from epitide.operators.exploration import count_table_rows
from epitide.operators.outcomes import FEATURES
from epitide.plans import audit, documents, enrichment, models, national, waves
from epitide.session import run_concurrently
from epitide.sources import RawSources, Warehouse
from epitide.sources.tables import Table

log = logging.getLogger(__name__)

INPUTS = (*enrichment.INPUTS, "demographics", *COLLECTION_SPECS, "starter_documents")


class Stage(NamedTuple):
    table: Table
    build: Callable[[], object]


def full_rebuild(
    sources: RawSources, warehouse: Warehouse, run_id: str = "initial"
) -> DataFrame:
    """Build all tables and return their row counts.

    A stage is skipped if it completed under the same ``run_id`` and its table still exists.
    Pass a new id to rebuild from changed sources.
    """
    if not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(f"run_id must be usable as a folder name: {run_id!r}")
    sources.check(*INPUTS)
    spark = warehouse.spark
    stages = _define_stages(sources, warehouse)

    def run_stages(*stage_names: str) -> None:
        for name in stage_names:
            marker_path = warehouse.path(f"_rebuilds/{run_id}/{name}")
            is_complete = files.exists(spark, marker_path)
            if is_complete and stages[name].table.exists():
                log.info("%s is already built", name)
                continue
            log.info("building %s", name)
            stages[name].build()
            if not is_complete:
                files.write_text(spark, marker_path, "")

    run_concurrently(
        spark,
        lambda: _build_in_dependency_order(warehouse, run_stages),
        lambda: run_stages(audit.SCORECARD),
        lambda: run_stages(*COLLECTION_SPECS),
    )
    return count_table_rows(
        {name: stage.table.read() for name, stage in stages.items()}
    )


def build_case_tables(sources: RawSources, warehouse: Warehouse) -> None:
    """Build the national table and its flags, waves, enriched cases, forecasts and clusters."""
    stages = _define_stages(sources, warehouse)

    def run_stages(*stage_names: str) -> None:
        for name in stage_names:
            stages[name].build()

    _build_in_dependency_order(warehouse, run_stages)


def summarize_tables_by_country(warehouse: Warehouse) -> DataFrame:
    """Summarize the tables from ``build_case_tables`` per country, for reconciliation."""
    one = lit(1)
    cluster_cols = [*FEATURES, "cluster"]
    projections = [
        warehouse.national_daily.read().select(
            *COUNTRY_KEY, one.alias("national_rows")
        ),
        warehouse.trend_flags.read().select(
            *COUNTRY_KEY, when(col("is_up"), one).alias("rising_days")
        ),
        warehouse.waves.read().select(*COUNTRY_KEY, one.alias("wave_count")),
        warehouse.enriched_cases.read().select(
            *COUNTRY_KEY, one.alias("enriched_rows"), "cases", "new_cases"
        ),
        warehouse.forecasts.read().select(
            *COUNTRY_KEY, "date", "forecast_new_cases", "fit_rmse"
        ),
        warehouse.result("clusters").read().select(*COUNTRY_KEY, *cluster_cols),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        projections,
    )
    count_cols = "national_rows", "rising_days", "wave_count", "enriched_rows"
    return combined.groupBy(*COUNTRY_KEY).agg(
        *(count(name).alias(name) for name in count_cols),
        F.sum("cases").alias("enriched_cases"),
        F.sum("new_cases").alias("enriched_new_cases"),
        F.min("date").alias("forecast_start"),
        F.sum("forecast_new_cases").alias("forecast_total"),
        *(F.max(name).alias(name) for name in ("fit_rmse", *cluster_cols)),
    )


def _build_in_dependency_order(
    warehouse: Warehouse, run_stages: Callable[..., None]
) -> None:
    run_stages("national_daily")
    run_concurrently(
        warehouse.spark,
        lambda: run_stages("trend_flags", "waves"),
        lambda: run_stages("enriched_cases"),
        lambda: run_stages("forecasts"),
        lambda: run_stages("clusters"),
    )


def _define_stages(sources: RawSources, warehouse: Warehouse) -> dict[str, Stage]:
    def read_confirmed() -> DataFrame:
        return warehouse.national_partitions(CONFIRMED)

    def make_collection_stage(name: str) -> Stage:
        return Stage(
            warehouse.documents(name),
            lambda: documents.set_up_collection(sources, warehouse, name),
        )

    return {
        audit.SCORECARD: Stage(
            warehouse.result(audit.SCORECARD),
            lambda: audit.audit_sources(sources, warehouse),
        ),
        "national_daily": Stage(
            warehouse.national_daily,
            lambda: national.build_national(sources, warehouse),
        ),
        "trend_flags": Stage(
            warehouse.trend_flags,
            lambda: waves.build_flags(read_confirmed(), warehouse),
        ),
        "waves": Stage(warehouse.waves, lambda: waves.build_waves(warehouse)),
        "enriched_cases": Stage(
            warehouse.enriched_cases,
            lambda: enrichment.build_enriched(sources, warehouse, read_confirmed()),
        ),
        "forecasts": Stage(
            warehouse.forecasts,
            lambda: models.build_forecasts(read_confirmed(), warehouse),
        ),
        "clusters": Stage(
            warehouse.result("clusters"),
            lambda: models.build_clusters(
                warehouse.national_daily.read(), sources, warehouse
            ),
        ),
        "annotations": make_collection_stage("annotations"),
        "external_sources": make_collection_stage("external_sources"),
    }
