"""Input loaders and SQL fragments shared across queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitide.operators import rollup
from epitide.sources import RawSources, Warehouse

# The country with county-level reports, used as the default for single-country queries.
COUNTY_COUNTRY = "Kelmarra"

# Incremental queries build from the reports loaded before this date, then ingest the rest.
INCREMENTAL_CUTOFF = datetime.date(2023, 2, 1)


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return RawSources(spark, data_dir).read(name)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, "case_reports")


def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national daily table without country codes, which most queries do not need."""
    return rollup.aggregate_daily_totals(reports(spark, data_dir))


def load_daily_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national daily table, including country codes."""
    return rollup.national_daily(reports(spark, data_dir))


def create_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[RawSources, Warehouse]:
    """Return the sources and an empty warehouse for a job to write to."""
    return RawSources(spark, data_dir), Warehouse.scratch(spark)


def split_reports(
    spark: SparkSession, data_dir: str, cutoff: datetime.date
) -> tuple[RawSources, DataFrame]:
    """Return the sources as of the start of ``cutoff``, and the reports loaded on or after it."""
    incremental_reports = reports(spark, data_dir).filter(col("loaded_at") >= cutoff)
    return RawSources(spark, data_dir, loaded_before=cutoff), incremental_reports


def rollup_sql(table: str = "case_reports", area: str = "country_region") -> str:
    """Return SQL that sums reports by area, case type and date."""
    return f"""
        SELECT {area}, case_type, date, max(iso3166_1) AS iso3166_1,
               sum(cases)::BIGINT AS total_cases, sum(difference)::BIGINT AS new_cases
        FROM {table} GROUP BY ALL"""


def series_sql(table: str = "case_reports", area: str = "country_region") -> str:
    """Return ``rollup_sql`` filtered to exclude groups with a null key."""
    not_null_filter = " AND ".join(
        f"{key} IS NOT NULL" for key in f"{area}, case_type, date".split(", ")
    )
    return f"SELECT * FROM ({rollup_sql(table, area)}) WHERE {not_null_filter}"


def with_tables_sql(sql: str, **overrides: str) -> str:
    """Wrap ``sql`` in CTEs that shadow the named tables with queries over the originals."""
    override_ctes = ", ".join(
        f"new_{name} AS ({query})" for name, query in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in overrides)
    return f"WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({sql}))"


def trailing_week_sql(partition_keys: str) -> str:
    return f"(PARTITION BY {partition_keys} ORDER BY date ROWS 6 PRECEDING)"


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to two decimal places.

    Rounds half away from zero, using integer arithmetic.
    """
    basis_points = f"(20000 * abs({numerator})::HUGEINT + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({basis_points}))::DOUBLE / 100"


def parse_day_sql(expr: str) -> str:
    """Return SQL that parses a string strictly as a yyyy-MM-dd date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"""


SERIES_SQL = series_sql()
CONFIRMED_SERIES_SQL = f"SELECT * FROM ({SERIES_SQL}) WHERE case_type = 'Confirmed'"
COVERAGE_SQL = """
    SELECT country_region, date,
           if(isnan(people_fully_vaccinated_per_hundred), NULL,
              people_fully_vaccinated_per_hundred) AS coverage
    FROM vaccinations WHERE country_region IS NOT NULL AND date IS NOT NULL"""
DAILY_COVERAGE_SQL = f"""
    SELECT country_region, date, max(coverage) AS people_fully_vaccinated_per_hundred
    FROM ({COVERAGE_SQL}) GROUP BY ALL"""
