"""Full rebuild and incremental refresh of the warehouse."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from epitide.plans import rebuild, refresh
from epitide.queries.common import (
    CONFIRMED_SERIES_SQL,
    INCREMENTAL_CUTOFF,
    split_reports,
    create_workspace,
)
from epitide.queries.documents import DOCUMENT_STORE_SETUP_SQL
from epitide.queries.enrichment import ENRICHED_CASES_SQL, OUTCOME_FEATURES_SQL
from epitide.queries.national import NATIONAL_DAILY_SQL
from epitide.queries.quality import SOURCE_AUDIT_SQL
from epitide.queries.waves import TREND_FLAGS_SQL, WAVES_SQL
from epitide.sources import Warehouse

_SQL_BY_TABLE = {
    "audit": SOURCE_AUDIT_SQL,
    "national_daily": NATIONAL_DAILY_SQL,
    "trend_flags": TREND_FLAGS_SQL,
    "waves": WAVES_SQL,
    "enriched_cases": ENRICHED_CASES_SQL,
    "forecasts": f"""SELECT unnest(range(14)) FROM ({CONFIRMED_SERIES_SQL})
                     GROUP BY country_region HAVING count(*) >= 14""",
    "clusters": f"FROM ({OUTCOME_FEATURES_SQL}) QUALIFY count(*) OVER () >= 4",
    "annotations": f"FROM ({DOCUMENT_STORE_SETUP_SQL}) WHERE collection = 'annotations'",
    "external_sources": f"FROM ({DOCUMENT_STORE_SETUP_SQL}) WHERE collection = 'external_sources'",
}
FULL_REBUILD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({table_sql})"
    for name, table_sql in _SQL_BY_TABLE.items()
)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all derived tables and collections and return their stored row counts."""
    return rebuild.full_rebuild(*create_workspace(spark, data_dir))


def derived_tables_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = INCREMENTAL_CUTOFF
) -> DataFrame:
    """Build the case tables as of ``cutoff``, refresh incrementally and summarize by country."""
    (sources, new_reports_df), warehouse = split_reports(
        spark, data_dir, cutoff
    ), Warehouse.scratch(spark)
    sources.check("report_changes")
    rebuild.build_case_tables(sources, warehouse)
    refresh.refresh_tables(
        sources,
        warehouse,
        new_reports_df,
        sources.read("report_changes"),
        f"since-{cutoff}",
    )
    return rebuild.summarize_tables_by_country(warehouse)
