"""Exploratory queries on the source tables and the query log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitide.model import DEATHS
from epitide.operators import exploration, query_log, repairs
from epitide.queries.common import COUNTY_COUNTRY, reports, source
from epitide.sources import RawSources, catalog
from epitide.sources.schemas import SOURCES

_PUBLISHED_TABLES = (
    "case_reports",
    "vaccinations",
    "demographics",
    "geo_index",
    "indicators",
)
_DATED_TABLES = ("case_reports", "report_changes", "vaccinations", "indicators")

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SOURCES
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table and collection."""
    return exploration.count_table_rows(
        {name: source(spark, data_dir, name) for name in SOURCES}
    )


SOURCE_CATALOG_SQL = f"""
    SELECT table_name, lower(column_name) AS column_name, ordinal_position::INT AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type, row_count
    FROM information_schema.columns JOIN ({ROW_COUNTS_SQL}) USING (table_name)
    WHERE table_name IN {_PUBLISHED_TABLES}"""


def source_catalog(spark: SparkSession, data_dir: str, like: str = "%") -> DataFrame:
    """Register the published sources as views and list their columns, types and row counts."""
    return catalog.describe_sources(
        RawSources(spark, data_dir), _PUBLISHED_TABLES, like
    )


WEEKLY_DEATHS_SQL = """
    SELECT country_region, date - (isodow(date) - 1)::INT AS week,
           sum(difference)::BIGINT AS new_deaths
    FROM case_reports
    WHERE case_type = 'Deaths' AND country_region IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""


def weekly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new deaths by country and week, binding the case type and period as SQL parameters."""
    query = """
        SELECT country_region, trunc(date, :period) AS week, sum(difference) AS new_deaths
        FROM {reports}
        WHERE case_type = :case_type AND country_region IS NOT NULL AND date IS NOT NULL
        GROUP BY ALL"""
    reports_df = reports(spark, data_dir)
    return catalog.run_parameterized_query(
        spark, query, reports=reports_df, case_type=DEATHS, period="week"
    )


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 arbitrary rows from the raw case reports."""
    return exploration.preview(reports(spark, data_dir))


TABLE_EXTENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, min(date) AS min_date,
               max(date) AS max_date FROM {name}""" for name in _DATED_TABLES
)


def table_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each dated source, to check where they overlap."""
    return exploration.summarize_tables(
        {name: source(spark, data_dir, name) for name in _DATED_TABLES}
    )


DATASET_EXTENT_SQL = """
    SELECT count(*) AS total_rows, min(date) AS earliest_date, max(date) AS latest_date,
           count(DISTINCT date) AS distinct_dates,
           count(DISTINCT country_region) AS distinct_countries
    FROM case_reports"""


def dataset_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case reports' row count, date range, and distinct date and country counts."""
    return exploration.summarize_reports(reports(spark, data_dir))


ROWS_BY_CASE_TYPE_SQL = (
    "SELECT case_type, count(*) AS row_count FROM case_reports GROUP BY ALL"
)


def rows_by_case_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by case type, sorted by descending count."""
    return exploration.count_rows_by_case_type(reports(spark, data_dir))


REPORTING_GRANULARITY_SQL = """
    SELECT if(grouping(case_type) = 1, 'all', 'case_type') AS scope, case_type,
           count(*) AS total_rows,
           count(*) FILTER (province_state IS NOT NULL) AS rows_with_province,
           count(*) FILTER (province_state IS NULL) AS rows_without_province
    FROM case_reports GROUP BY ROLLUP (case_type)"""


def reporting_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regional and national reports, by case type and overall."""
    return exploration.count_reports_by_granularity(reports(spark, data_dir))


TOP_PROVINCES_SQL = """
    SELECT country_region,
           rank() OVER (PARTITION BY country_region
                        ORDER BY count(*) DESC, province_state NULLS FIRST)::INT AS position,
           province_state, count(*) AS row_count
    FROM case_reports WHERE case_type = 'Confirmed' AND country_region IS NOT NULL
    GROUP BY country_region, province_state QUALIFY position <= 10"""


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten provinces by number of confirmed case reports."""
    return exploration.get_top_provinces(reports(spark, data_dir))


FIPS_MATCH_COUNTS_SQL = """
    SELECT country_region, count(*) AS report_rows, count(fips) AS rows_with_fips,
           sum((SELECT count(*) FROM demographics d WHERE d.fips = r.fips))::BIGINT AS matched_rows
    FROM case_reports r GROUP BY country_region"""


def fips_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched rows per country when joining reports to census data on FIPS code."""
    demographics_df = source(spark, data_dir, "demographics")
    return exploration.count_fips_matches(reports(spark, data_dir), demographics_df)


FIPS_KEY_SAMPLES_SQL = f"""
    SELECT table_name,
           rank() OVER (PARTITION BY table_name ORDER BY fips NULLS FIRST)::INT AS sample_no, fips
    FROM (SELECT 'demographics' AS table_name, fips FROM demographics
          UNION SELECT 'case_reports', fips FROM case_reports
          WHERE country_region = '{COUNTY_COUNTRY}' AND fips IS NOT NULL)
    QUALIFY sample_no <= 10"""


def fips_key_samples(
    spark: SparkSession, data_dir: str, country: str = COUNTY_COUNTRY
) -> DataFrame:
    """Sample ten FIPS codes each from a country's reports and the census, to compare formats."""
    is_county_report = (col("country_region") == country) & col("fips").isNotNull()
    tables = {
        "case_reports": reports(spark, data_dir).filter(is_county_report),
        "demographics": source(spark, data_dir, "demographics"),
    }
    return exploration.sample_keys(tables, "fips")


VACCINATION_NAME_COVERAGE_SQL = """
    SELECT *, count(*) FILTER (matched) OVER () AS matched_names
    FROM (SELECT DISTINCT country_region,
                 coalesce(country_region IN (SELECT country_region FROM case_reports), false)
                     AS matched
          FROM vaccinations)"""


def vaccination_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which country names in the vaccination data have a match in the case reports."""
    vaccinations_df = source(spark, data_dir, "vaccinations")
    return exploration.compute_key_coverage(
        vaccinations_df, reports(spark, data_dir), "country_region"
    )


def _repairs_sql(table: str, ref_table: str, key: str, normalized_key: str) -> str:
    return f"""
        WITH lost AS (
            SELECT {key}, {normalized_key} AS loose, count(*) AS lost_rows
            FROM {table} ANTI JOIN {ref_table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL)
        SELECT {key}, lost_rows, count(other) AS candidates,
               if(candidates = 1, any_value(other), NULL) AS suggestion
        FROM lost LEFT JOIN (SELECT DISTINCT {key} AS other, {normalized_key} AS loose FROM {ref_table})
            USING (loose)
        GROUP BY {key}, lost_rows"""


VACCINATION_NAME_REPAIRS_SQL = _repairs_sql(
    "vaccinations",
    "case_reports",
    "country_region",
    r"lower(strip_accents(regexp_replace(country_region, '[\pZ\s]', '', 'g')))",
)


def vaccination_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched country names in the vaccination data, with suggested spellings."""
    return repairs.suggest_name_repairs(
        source(spark, data_dir, "vaccinations"), reports(spark, data_dir)
    )


FIPS_REPAIRS_SQL = _repairs_sql(
    "case_reports",
    "demographics",
    "fips",
    "ltrim(if(fips LIKE '%.0', fips[:-3], fips), '0')",
)


def fips_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FIPS codes that have no match in the census data, with suggested format fixes."""
    return repairs.suggest_fips_repairs(
        reports(spark, data_dir), source(spark, data_dir, "demographics")
    )


_CASE_STATEMENTS_SQL = """
    SELECT *, CASE WHEN regexp_matches(query_text, 'national.daily.cases', 'is') THEN 'rollup'
                   WHEN regexp_matches(query_text, 'group by date', 'is')
                       AND regexp_matches(query_text, 'case.reports', 'is') THEN 'raw' END
        AS access_path
    FROM query_log WHERE access_path IS NOT NULL"""

QUERY_LOG_SEARCH_SQL = f"""
    SELECT rank() OVER (ORDER BY start_time DESC, query_id)::INT AS position, query_id,
           bytes_scanned, total_elapsed_time AS elapsed_ms, left(query_text, 60) AS query_start
    FROM ({_CASE_STATEMENTS_SQL}) QUALIFY position <= 10"""


def query_log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest logged queries for daily totals, on either the rollup or raw table."""
    query_log_df = source(spark, data_dir, "query_log")
    return query_log.get_latest_statements(query_log.find_case_statements(query_log_df))


QUERY_COST_COMPARISON_SQL = f"""
    SELECT access_path, count(*) AS query_count, sum(bytes_scanned)::BIGINT AS total_bytes_scanned,
           avg(bytes_scanned) AS mean_bytes_scanned, avg(total_elapsed_time) AS mean_elapsed_ms
    FROM ({_CASE_STATEMENTS_SQL}) GROUP BY ALL"""


def query_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of logged queries on the national table and on the raw reports."""
    query_log_df = source(spark, data_dir, "query_log")
    return query_log.compare_query_costs(query_log.find_case_statements(query_log_df))
