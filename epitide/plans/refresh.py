"""Incrementally apply new reports and corrections to the stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitide.files import materialize, scratch_scope
from epitide.model import CONFIRMED, COUNTRY_KEY
from epitide.operators.corrections import aggregate_corrected_groups, get_affected_keys
from epitide.operators.joins import null_safe_semi_join
from epitide.operators.rollup import filter_series_rows
from epitide.plans import enrichment, models, national, waves
from epitide.session import run_concurrently
from epitide.sources import RawSources, Warehouse


def refresh_tables(
    sources: RawSources,
    warehouse: Warehouse,
    reports: DataFrame | None = None,
    changes: DataFrame | None = None,
    update_id: str | None = None,
) -> None:
    """Incrementally refresh the national table and all existing downstream tables.

    New ``reports`` are applied once per ``update_id``, unless a correction overrides their key.
    Rows affected by new ``changes`` are recomputed from all reports and corrections so far, so
    arrival order and batching do not matter for either input. Changes are logged as applied only
    in the last step: the next run retries an interrupted one, while redelivered changes that
    were already applied cause no writes.
    """
    if reports is not None and not update_id:
        raise ValueError(
            "reports need an update_id, by which a repeated delivery is recognised"
        )
    if warehouse.enriched_cases.update_ids():
        raise FileExistsError(
            "this warehouse's enriched cases are kept by a stream of their own"
        )
    with scratch_scope():
        if reports is not None:
            national.add_reports(warehouse, reports, update_id)
        new_changes = (
            None if changes is None else _correct_national(sources, warehouse, changes)
        )
        if affected_keys := [
            get_affected_keys(df) for df in (reports, new_changes) if df is not None
        ]:
            _recompute_downstream_tables(
                sources, warehouse, reduce(DataFrame.union, affected_keys).distinct()
            )
        if new_changes is not None:
            warehouse.corrections.append(new_changes)


def apply_corrections(
    sources: RawSources, warehouse: Warehouse, changes: DataFrame
) -> None:
    """Run ``refresh_tables`` with corrections only."""
    refresh_tables(sources, warehouse, changes=changes)


def compact(warehouse: Warehouse) -> None:
    """Compact each table's incremental updates into a full snapshot for faster reads."""
    national.apply_pending_deliveries(warehouse)
    run_concurrently(
        warehouse.spark, *(table.compact for table in warehouse.updatable_tables())
    )


def _correct_national(
    sources: RawSources, warehouse: Warehouse, changes: DataFrame
) -> DataFrame | None:
    """Recompute national rows affected by unapplied changes and return those changes, if any."""
    corrections_table = warehouse.corrections
    id_filter = col("change_id") >= changes.agg(F.min("change_id")).scalar()
    new_changes = materialize(
        corrections_table.absent(changes, among=id_filter), "changes"
    )
    if new_changes.isEmpty():
        return None
    affected_keys = get_affected_keys(new_changes)
    reports = national.read_applied_reports(sources, warehouse, near=affected_keys)
    corrected_totals = aggregate_corrected_groups(
        reports, corrections_table.read().union(new_changes), affected_keys
    )
    warehouse.national_daily.replace_groups(affected_keys, corrected_totals)
    return new_changes


def _recompute_downstream_tables(
    sources: RawSources, warehouse: Warehouse, affected_keys: DataFrame
) -> None:
    """Propagate changes in the national table to the existing downstream tables.

    Waves and forecasts are recomputed over each affected country's full history, because one
    historical value can renumber all later waves or change a model fit.
    """
    tables = (
        warehouse.trend_flags,
        warehouse.waves,
        warehouse.enriched_cases,
        warehouse.forecasts,
    )
    steps = [partial(models.redo_clusters, sources, warehouse)]
    if any(table.exists() for table in tables):
        confirmed_keys = materialize(
            affected_keys.filter(col("case_type") == CONFIRMED), "groups"
        )
        confirmed = warehouse.national_partitions(CONFIRMED)
        daily = materialize(
            null_safe_semi_join(
                confirmed, confirmed_keys.select(*COUNTRY_KEY).distinct()
            ),
            "series",
        )
        countries = filter_series_rows(confirmed_keys).select(*COUNTRY_KEY).distinct()
        series = daily.join(countries, [*COUNTRY_KEY], "left_semi")
        steps += [
            partial(waves.redo_waves, warehouse, countries, series),
            partial(models.redo_forecasts, warehouse, countries, series),
            partial(
                enrichment.redo_enriched,
                sources,
                warehouse,
                confirmed_keys,
                null_safe_semi_join(daily, confirmed_keys),
            ),
        ]
    run_concurrently(warehouse.spark, *steps)
