"""Store copies of the sources with near-miss join keys repaired, and audit the effect."""

from dataclasses import replace

from pyspark.sql import DataFrame

from epitide.operators import repairs
from epitide.plans.audit import audit_tables, materialize_county_counters
from epitide.session import run_concurrently
from epitide.sources import RawSources, Warehouse


def repair_sources(sources: RawSources, warehouse: Warehouse) -> DataFrame:
    """Repair vaccination country names and FIPS codes; return audit counts before and after.

    Writes the repaired copies, their audit, and every unmatched value with its replacement to
    ``repaired/``. The replacement is null if there is no unique match. Sources are not modified.
    """
    source_names = "case_reports", "vaccinations", "demographics"
    sources.check(*source_names)
    reports, vaccinations, demographics = map(sources.read, source_names)
    target = replace(warehouse, root=warehouse.path("repaired"))

    def save_repaired(
        name: str, df: DataFrame, key: str, suggestions: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        replacements = target.save(f"{key}_replacements", suggestions)
        return (
            target.save(name, repairs.apply_repairs(df, replacements, key)),
            replacements,
        )

    with materialize_county_counters(reports) as counters:
        fips_suggestions = repairs.suggest_fips_repairs(
            counters, demographics, counted_in="total_rows"
        )
        name_suggestions = repairs.suggest_name_repairs(vaccinations, counters)
        (repaired_reports, fips_replacements), (repaired_vaccinations, _) = (
            run_concurrently(
                warehouse.spark,
                lambda: save_repaired(
                    "case_reports", reports, "fips", fips_suggestions
                ),
                lambda: save_repaired(
                    "vaccinations", vaccinations, "country_region", name_suggestions
                ),
            )
        )
        audit_after = audit_tables(
            repaired_reports, repaired_vaccinations, demographics, target
        )
        # Repairs change only a report's fips and map equal codes to the same value, so results
        # can be reused: the source has the same national series as the repaired copy, and every
        # duplicate key in the source is also a duplicate in the copy.
        audit_before = audit_tables(
            reports,
            vaccinations,
            demographics,
            warehouse,
            counted=counters,
            known_series=audit_after.series,
            duplicates_among=repairs.expand_with_original_keys(
                audit_after.duplicates, fips_replacements, "fips"
            ),
        )
    return audit_before.scorecard.withColumnRenamed("found", "found_before").join(
        audit_after.scorecard.withColumnRenamed("found", "found_after"), "check_name"
    )
