"""Write the enriched confirmed cases and their exploratory data analysis (EDA) report."""

import logging

from pyspark.sql import DataFrame

from epitide.files import materialized, scratch_scope
from epitide.operators import enrichment
from epitide.operators.profile import AlertThresholds, TableProfile
from epitide.operators.rollup import filter_confirmed_daily, national_daily
from epitide.session import run_concurrently
from epitide.sources import RawSources, Warehouse

log = logging.getLogger(__name__)

INPUTS = ("case_reports", "vaccinations", "geo_index", "indicators")


def load_indicators_by_code(sources: RawSources) -> DataFrame:
    """Load the latest GDP per capita and population for each country code."""
    return enrichment.get_indicators_by_code(
        sources.read("geo_index"), sources.read("indicators")
    )


def enriched_cases(sources: RawSources, daily: DataFrame | None = None) -> DataFrame:
    """Enrich the confirmed rows of a national table, which is built from the reports if omitted."""
    if daily is None:
        daily = national_daily(sources.read("case_reports"))
    vaccinations = sources.read("vaccinations")
    return enrichment.enrich_cases(
        filter_confirmed_daily(daily), vaccinations, load_indicators_by_code(sources)
    )


def build_enriched(
    sources: RawSources, warehouse: Warehouse, daily: DataFrame | None = None
) -> DataFrame:
    """Overwrite the enriched table, report its match rate and return the stored table."""
    sources.check(*INPUTS)
    stored = warehouse.enriched_cases.replace(enriched_cases(sources, daily))
    _report_match_rate(stored, sources, warehouse, "findings")
    return stored


def redo_enriched(
    sources: RawSources, warehouse: Warehouse, groups: DataFrame, daily: DataFrame
) -> None:
    """Recompute the given confirmed-case groups from ``daily`` if the enriched table exists."""
    if warehouse.enriched_cases.exists():
        warehouse.enriched_cases.replace_groups(groups, enriched_cases(sources, daily))


@scratch_scope()
def build_eda_report(
    sources: RawSources,
    warehouse: Warehouse,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Enrich and profile the cases, overwrite all EDA report tables and return the overview."""
    sources.check(*INPUTS)
    enriched = warehouse.save("eda_report/enriched_cases", enriched_cases(sources))
    profile = TableProfile(enriched)
    overview, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save("eda_report/overview", profile.overview()),
        lambda: warehouse.save("eda_report/numeric", profile.numeric()),
        lambda: warehouse.save("eda_report/top_values", profile.top_values()),
        lambda: warehouse.save("eda_report/histograms", profile.histograms()),
        lambda: warehouse.save("eda_report/alerts", profile.alerts(thresholds)),
        lambda: _report_match_rate(enriched, sources, warehouse, "eda_report"),
    )
    return overview


def _report_match_rate(
    enriched: DataFrame, sources: RawSources, warehouse: Warehouse, output_dir: str
) -> None:
    matches_by_country = enrichment.count_geo_matches(
        enriched, sources.read("geo_index")
    )
    with materialized(matches_by_country, "match-counts") as match_counts:
        unmatched = enrichment.unenriched_countries(match_counts)
        match_rate, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.save(
                f"{output_dir}/match_rate", enrichment.match_rate(match_counts)
            ).first(),
            lambda: warehouse.save(f"{output_dir}/unenriched_countries", unmatched),
        )
    log.info("of %d confirmed rows, %d have an area (%s%%)", *match_rate)
