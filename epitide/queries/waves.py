"""Trend flag and wave detection queries for countries and counties."""

from pyspark.sql import DataFrame, SparkSession

from epitide.model import CONFIRMED, COUNTY_KEY
from epitide.operators import notes, rollup, waves
from epitide.plans.national import build_national
from epitide.plans.refresh import apply_corrections
from epitide.plans.waves import build_flags, build_waves
from epitide.queries.common import (
    load_daily,
    reports,
    series_sql,
    source,
    trailing_week_sql,
    create_workspace,
)
from epitide.queries.national import CORRECTED_REPORTS_SQL, COUNTRY_LIST_SQL
from epitide.sources import Warehouse


def _flags_sql(table: str = "case_reports", area: str = "country_region") -> str:
    lag_expr = f"lag(smoothed_new_cases, 3) OVER (PARTITION BY {area} ORDER BY date)"
    return f"""
        SELECT *, smoothed_new_cases > {lag_expr} AS is_up, smoothed_new_cases < {lag_expr} AS is_down
        FROM (SELECT {area}, date, new_cases,
                     sum(new_cases) OVER week / count(new_cases) OVER week AS smoothed_new_cases
              FROM ({series_sql(table, area)}) WHERE case_type = 'Confirmed'
              WINDOW week AS {trailing_week_sql(area)})"""


def _waves_sql(table: str = "case_reports", area: str = "country_region") -> str:
    """Build SQL that encodes each series' trend flags as a string and matches waves by regex."""
    return f"""
        WITH words AS (
            SELECT {area}, list(date ORDER BY date) AS dates,
                   list(smoothed_new_cases ORDER BY date) AS means,
                   regexp_extract_all(string_agg(
                       CASE WHEN is_up THEN 'u' WHEN is_down THEN 'd' ELSE '-' END,
                       '' ORDER BY date), '.+?uuu+ddd+') AS pieces
            FROM ({_flags_sql(table, area)}) GROUP BY {area}),
        matches AS (
            SELECT *, list_sum([length(piece) FOR piece IN pieces[:n]])::INT AS last_row,
                   regexp_extract(pieces[n], '.uuu+ddd+$') AS wave,
                   last_row - length(wave) + 1 AS anchor
            FROM (SELECT *, generate_subscripts(pieces, 1) AS n FROM words))
        SELECT {area}, n::INT AS wave_number, dates[anchor + 1] AS wave_start,
               dates[anchor + length(rtrim(wave, 'd')) - 1] AS peak_date,
               dates[last_row] AS wave_end,
               round(list_max(means[anchor:last_row]))::BIGINT AS peak_smoothed_new_cases
        FROM matches"""


def _detect_country_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.detect_waves(waves.trend_flags(load_daily(spark, data_dir)))


TREND_FLAGS_SQL = _flags_sql()


def trend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each country's smoothed new cases with flags for rising and falling days."""
    return build_flags(load_daily(spark, data_dir), Warehouse.scratch(spark))


WAVES_SQL = _waves_sql()


def wave_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trend flags and use them to detect each country's waves."""
    return waves.detect_waves(trend_flags(spark, data_dir))


TOP_WAVES_SQL = f"""
    SELECT country_region,
           rank() OVER (PARTITION BY country_region
                        ORDER BY peak_smoothed_new_cases DESC, wave_number)::INT AS position,
           * EXCLUDE (country_region)
    FROM ({WAVES_SQL}) QUALIFY position <= 10"""


def top_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 10 waves by peak smoothed new cases."""
    return waves.get_top_waves(_detect_country_waves(spark, data_dir))


COUNTY_WAVES_SQL = _waves_sql(area="country_region, fips")


def county_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect waves for each county."""
    county_daily_df = rollup.aggregate_daily_totals(
        reports(spark, data_dir), COUNTY_KEY
    )
    return waves.detect_waves(
        waves.trend_flags(county_daily_df, COUNTY_KEY), COUNTY_KEY
    )


CORRECTED_WAVES_SQL = _waves_sql(f"({CORRECTED_REPORTS_SQL})")


def waves_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the waves table, then recompute waves for the countries affected by corrections."""
    sources, warehouse = create_workspace(spark, data_dir)
    sources.check("report_changes")
    build_national(sources, warehouse)
    build_flags(warehouse.national_partitions(CONFIRMED), warehouse)
    build_waves(warehouse)
    apply_corrections(sources, warehouse, sources.read("report_changes"))
    return warehouse.waves.read()


WAVES_WITH_ANNOTATIONS_SQL = f"""
    SELECT w.country_region, wave_number, peak_date, count(annotation_id) AS annotation_count,
           first(annotation_id ORDER BY abs(date - peak_date), annotation_id)
               AS nearest_annotation_id,
           first(date - peak_date ORDER BY abs(date - peak_date), annotation_id)::INT
               AS days_from_peak
    FROM ({WAVES_SQL}) w JOIN ({COUNTRY_LIST_SQL}) c USING (country_region)
    LEFT JOIN (SELECT * FROM annotations WHERE case_type = 'Confirmed') a
        ON a.iso3166_1 = c.iso3166_1 AND date BETWEEN wave_start AND wave_end
    GROUP BY 1, 2, 3"""


def waves_with_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotation count within each wave and the annotation nearest to its peak."""
    countries_df = rollup.list_countries(reports(spark, data_dir))
    annotations_df = source(spark, data_dir, "annotations")
    return notes.annotate_waves(
        _detect_country_waves(spark, data_dir), countries_df, annotations_df
    )
