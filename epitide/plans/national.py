"""Build and read the stored national daily table.

The table aggregates the source reports, later report batches, and all corrections to either.
"""

import datetime
import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from epitide.model import CONFIRMED, COUNTRY_KEY
from epitide.operators import corrections, rollup, series
from epitide.sources import RawSources, Warehouse

log = logging.getLogger(__name__)


class BuildCounts(NamedTuple):
    raw_rows: int
    written_rows: int


def build_national(
    sources: RawSources, warehouse: Warehouse, keep_reports: bool = False
) -> BuildCounts:
    """Overwrite the national table with a full rollup, including stored batches and corrections.

    Once ``keep_reports`` is passed, this and later builds store a partitioned copy of the source
    in the warehouse, so that corrections only need to read the affected partitions.
    """
    sources.check("case_reports")
    if keep_reports or warehouse.source_reports.exists():
        warehouse.source_reports.replace(sources.read("case_reports"))
    observation = Observation()
    reports = _union_delivered_reports(sources.read("case_reports"), warehouse)
    reports = reports.observe(observation, count("*").alias("rows"))
    if warehouse.corrections.exists():
        partials = corrections.aggregate_corrected_reports(
            reports, warehouse.corrections.read()
        )
    else:
        partials = rollup.aggregate_national_partials(reports)
    cutoff = sources.loaded_before and sources.loaded_before.isoformat()
    written_rows = warehouse.national_daily.replace(
        partials, from_source=True, cutoff=cutoff
    ).count()
    # Spark drops the observed metrics of an empty stage, so fall back to an explicit count.
    counts = BuildCounts(
        (
            observation.get["rows"]
            if written_rows and observation.get
            else reports.count()
        ),
        written_rows,
    )
    log.info("rolled %d reports up to %d national rows", *counts)
    return counts


def add_reports(warehouse: Warehouse, reports: DataFrame, update_id: str) -> None:
    """Store a batch of reports and add it to the national table. Idempotent per ``update_id``."""
    # Rebalance first: each write task sorts its rows, and a compressed split can hold too many.
    warehouse.arrived_reports.append(
        reports.hint("rebalance", *COUNTRY_KEY, "date"), update_id
    )
    apply_pending_deliveries(warehouse)


def apply_pending_deliveries(warehouse: Warehouse) -> None:
    """Aggregate and append stored batches missing from the national table, e.g. after a crash."""
    arrived_table = warehouse.arrived_reports
    national_table = warehouse.national_daily
    for update_id in sorted(arrived_table.update_ids() - national_table.update_ids()):
        batch = arrived_table.read_update(update_id)
        uncorrected_totals = corrections.aggregate_uncorrected_reports(
            batch, warehouse.corrections.read()
        )
        national_table.append(uncorrected_totals, update_id)


def read_applied_reports(
    sources: RawSources, warehouse: Warehouse, near: DataFrame
) -> DataFrame:
    """Read the reports applied to the national table, covering at least the groups in ``near``.

    Source reports are included only up to the last build's cutoff, and not at all if the table
    was never built from the source.
    """
    build_settings = warehouse.national_daily.settings()
    if not build_settings.get("from_source"):
        reports = warehouse.source_reports.empty()
    elif warehouse.source_reports.exists():
        reports = warehouse.source_reports.read_near(near)
    else:
        cutoff = build_settings["cutoff"] and datetime.date.fromisoformat(
            build_settings["cutoff"]
        )
        reports = replace(sources, loaded_before=cutoff).read("case_reports")
    return _union_delivered_reports(reports, warehouse, near)


def _union_delivered_reports(
    reports: DataFrame, warehouse: Warehouse, near: DataFrame | None = None
) -> DataFrame:
    arrived_table = warehouse.arrived_reports
    if not arrived_table.exists():
        return reports
    apply_pending_deliveries(warehouse)
    return reports.union(
        arrived_table.read() if near is None else arrived_table.read_near(near)
    )


def lookup_series(
    warehouse: Warehouse,
    country: str,
    case_type: str = CONFIRMED,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Read one country's time series, using partition pruning and Parquet predicate pushdown."""
    partitions = warehouse.national_partitions(case_type, country, start, end)
    return series.get_case_series(partitions, country, case_type, start, end)
