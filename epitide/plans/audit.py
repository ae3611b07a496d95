"""Data quality audit that writes findings to detail tables and their counts to a scorecard."""

from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from epitide.files import materialized
from epitide.model import COUNTY_KEY
from epitide.operators import exploration, quality
from epitide.operators.rollup import aggregate_daily_totals
from epitide.session import run_concurrently
from epitide.sources import RawSources, Warehouse

SCORECARD = "audit"


class SeriesFindings(NamedTuple):
    """Findings that depend only on the national cumulative totals."""

    decreases: DataFrame
    gaps: DataFrame


class AuditResult(NamedTuple):
    """An audit's stored scorecard and the stored findings that a later audit can reuse."""

    scorecard: DataFrame
    duplicates: DataFrame
    series: SeriesFindings


def report_decreases(daily: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save and return all decreases in cumulative totals, and save the latest ones separately."""
    return _store_decreases(quality.find_cumulative_decreases(daily), warehouse)


def report_gaps(daily: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save and return all series with missing dates, and save the largest gaps separately."""
    return _store_gaps(quality.find_reporting_gaps(daily), warehouse)


def materialize_county_counters(
    reports: DataFrame,
) -> AbstractContextManager[DataFrame]:
    """Materialize quality counters per country and FIPS code for the duration of a ``with`` block."""
    return materialized(quality.quality_counters(reports, COUNTY_KEY), "counters")


def audit_sources(sources: RawSources, warehouse: Warehouse) -> DataFrame:
    """Run all checks on the raw sources, overwrite the stored findings and return the scorecard."""
    source_names = "case_reports", "vaccinations", "demographics"
    sources.check(*source_names)
    return audit_tables(*map(sources.read, source_names), warehouse).scorecard


def audit_tables(
    reports: DataFrame,
    vaccinations: DataFrame,
    demographics: DataFrame,
    warehouse: Warehouse,
    counted: DataFrame | None = None,
    known_series: SeriesFindings | None = None,
    duplicates_among: DataFrame | None = None,
) -> AuditResult:
    """Run the same audit as ``audit_sources`` on the given DataFrames.

    Callers can pass precomputed results to avoid recomputation: ``counted`` is the output of
    ``materialize_county_counters``, ``known_series`` holds the series findings, and
    ``duplicates_among`` holds candidate keys, which must include every duplicate key.
    """

    def report_series_findings() -> SeriesFindings:
        if known_series is None:
            return _check_series(reports, warehouse)
        return _store_series_findings(known_series, warehouse)

    with (
        materialize_county_counters(reports)
        if counted is None
        else nullcontext(counted)
    ) as counters:
        (row_count,) = counters.agg(zeroifnull(F.sum("total_rows"))).first()
        duplicate_keys = quality.duplicate_keys(
            reports, row_count=row_count, among=duplicates_among
        )
        unmatched_names = exploration.find_unmatched_keys(
            vaccinations, counters, "country_region"
        )
        stored_duplicates, series_findings, stored_unmatched, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.save("findings/duplicate_keys", duplicate_keys),
            report_series_findings,
            lambda: warehouse.save("findings/unmatched_names", unmatched_names),
            lambda: warehouse.save(
                "findings/negative_rows", quality.filter_negative_reports(reports)
            ),
        )
        fips_match_counts = exploration.count_fips_matches_from_totals(
            counters, demographics
        )
        check_results = [
            _build_scorecard_rows(
                counters,
                total_rows="total_rows",
                null_country=when(isnull("country_region"), col("total_rows")),
                null_date="null_date_rows",
                null_case_type="null_case_type_rows",
                null_cases="null_cases_rows",
                negative_cases="negative_case_rows",
            ),
            _build_scorecard_rows(stored_duplicates, duplicate_keys=lit(1)),
            _build_scorecard_rows(
                series_findings.decreases, cumulative_decreases=lit(1)
            ),
            _build_scorecard_rows(series_findings.gaps, series_with_gaps=lit(1)),
            _build_scorecard_rows(fips_match_counts, fips_matches="matched_rows"),
            _build_scorecard_rows(stored_unmatched, unmatched_vaccination_names=lit(1)),
        ]
        scorecard = warehouse.save(
            SCORECARD, reduce(DataFrame.unionByName, check_results)
        )
        return AuditResult(scorecard, stored_duplicates, series_findings)


def _check_series(reports: DataFrame, warehouse: Warehouse) -> SeriesFindings:
    with materialized(
        aggregate_daily_totals(reports).drop("new_cases"), "daily"
    ) as daily:
        decreases, gaps = run_concurrently(
            warehouse.spark,
            lambda: report_decreases(daily, warehouse),
            lambda: report_gaps(daily, warehouse),
        )
    return SeriesFindings(decreases, gaps)


def _store_series_findings(
    findings: SeriesFindings, warehouse: Warehouse
) -> SeriesFindings:
    return SeriesFindings(
        _store_decreases(findings.decreases, warehouse),
        _store_gaps(findings.gaps, warehouse),
    )


def _store_decreases(decreases: DataFrame, warehouse: Warehouse) -> DataFrame:
    stored = warehouse.save("findings/decreases", decreases)
    warehouse.save("findings/newest_decreases", quality.newest_decreases(stored))
    return stored


def _store_gaps(gaps: DataFrame, warehouse: Warehouse) -> DataFrame:
    stored = warehouse.save("findings/gaps", gaps)
    warehouse.save("findings/worst_gaps", quality.worst_gaps(stored))
    return stored


def _build_scorecard_rows(df: DataFrame, **checks: Column | str) -> DataFrame:
    """Build one scorecard row per check by summing its expression over ``df``."""
    totals = df.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in checks.items())
    )
    return totals.unpivot([], [*checks], "check_name", "found")
