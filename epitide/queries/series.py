"""Trend, rate and ranking queries over the national time series."""

from pyspark.sql import DataFrame, SparkSession

from epitide.model import CONFIRMED, WINDOW_PARAM
from epitide.operators import leaders, series
from epitide.queries.common import (
    CONFIRMED_SERIES_SQL,
    COVERAGE_SQL,
    SERIES_SQL,
    load_daily,
    rounded_percent_sql,
    source,
    trailing_week_sql,
)
from epitide.sources import Warehouse, json_lines

_WEEK_WINDOW_SQL = trailing_week_sql("country_region, case_type")
_LAST_DATE_SQL = "(SELECT max(date) FROM case_reports)"

ROLLING_AVERAGE_SQL = f"""
    SELECT country_region, case_type, date, total_cases AS cases, new_cases,
           avg(new_cases) OVER {_WEEK_WINDOW_SQL} AS rolling_avg_new_cases
    FROM ({SERIES_SQL})"""


def rolling_average(
    spark: SparkSession, data_dir: str, window: int = WINDOW_PARAM.default
) -> DataFrame:
    """Return the reported daily counts and their rolling average for each national series."""
    return series.rolling_average(load_daily(spark, data_dir), window)


CONFIRMED_ROLLING_AVERAGE_SQL = f"""
    SELECT * EXCLUDE (case_type) FROM ({ROLLING_AVERAGE_SQL}) WHERE case_type = 'Confirmed'"""


def case_series_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the smoothed confirmed case series as strict JSON Lines and read it back."""
    smoothed_df = series.rolling_average(
        load_daily(spark, data_dir), case_type=CONFIRMED
    ).drop("case_type")
    export_path = Warehouse.scratch(spark).path("exports/case_series")
    json_lines.write_records(smoothed_df, export_path)
    return json_lines.read_records(spark, export_path, smoothed_df.schema.toDDL())


DERIVED_NEW_CASES_SQL = f"""
    SELECT *, avg(new_cases) OVER {_WEEK_WINDOW_SQL} AS new_cases_7day_avg
    FROM (SELECT country_region, case_type, date, total_cases AS cumulative_cases,
                 total_cases - lag(total_cases) OVER {_WEEK_WINDOW_SQL} AS new_cases
          FROM ({SERIES_SQL}))"""


def derived_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily new cases and their 7-day average from the national cumulative totals."""
    return series.derive_new_cases(load_daily(spark, data_dir))


LATEST_SERIES_ROWS_SQL = f"""
    SELECT * EXCLUDE (case_type) FROM ({DERIVED_NEW_CASES_SQL}) WHERE case_type = 'Confirmed'
    QUALIFY rank() OVER (PARTITION BY country_region ORDER BY date DESC) <= 30"""


def latest_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 rows of each country's confirmed case series.

    Daily differences and averages are computed over the full history before filtering.
    """
    history_df = series.derive_new_cases(
        load_daily(spark, data_dir), case_type=CONFIRMED
    )
    return series.get_latest_rows(history_df).drop("case_type")


MONTHLY_GROWTH_SQL = f"""
    WITH months AS (
        SELECT country_region, make_date(year(date), month(date), 1) AS month,
               max(total_cases) AS cumulative_cases
        FROM ({CONFIRMED_SERIES_SQL}) GROUP BY ALL),
    steps AS (
        SELECT *, lag(cumulative_cases) OVER (PARTITION BY country_region ORDER BY month)
            AS prev_month_cases
        FROM months)
    SELECT *, {rounded_percent_sql("cumulative_cases - prev_month_cases", "prev_month_cases")}
        AS mom_growth_pct
    FROM steps"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month growth in confirmed cases for each country."""
    return series.compute_monthly_growth(load_daily(spark, data_dir))


FATALITY_RATE_SERIES_SQL = f"""
    SELECT country_region, date, c.total_cases AS confirmed, d.total_cases AS deaths,
           100 * d.total_cases::DOUBLE / c.total_cases AS cfr_percent
    FROM ({CONFIRMED_SERIES_SQL}) c JOIN ({SERIES_SQL}) d USING (country_region, date)
    WHERE d.case_type = 'Deaths' AND c.total_cases > 0"""


def fatality_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case fatality rate by country and date."""
    return series.compute_fatality_rates(load_daily(spark, data_dir))


REGULAR_DAILY_SERIES_SQL = f"""
    WITH days AS ({CONFIRMED_SERIES_SQL}),
    calendar AS (
        SELECT country_region,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM days GROUP BY country_region)
    SELECT country_region, date, greatest(days.new_cases, 0) AS new_cases,
           case_type IS NOT NULL AS reported
    FROM calendar LEFT JOIN days USING (country_region, date)"""


def regular_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new confirmed cases per country as a gap-filled, non-negative series for modelling."""
    return series.fill_date_gaps(load_daily(spark, data_dir))


VACCINATION_SERIES_SQL = f"""
    SELECT country_region, date, coverage AS people_fully_vaccinated_per_hundred
    FROM ({COVERAGE_SQL})"""


def vaccination_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported vaccination coverage, ordered by country and date."""
    coverage_df = series.get_vaccination_series(source(spark, data_dir, "vaccinations"))
    return coverage_df.orderBy("country_region", "date")


TOP_COUNTRIES_SQL = f"""
    SELECT rank() OVER (ORDER BY total_cases DESC NULLS LAST, country_region)::INT AS position,
           country_region, total_cases AS total_confirmed
    FROM ({CONFIRMED_SERIES_SQL}) WHERE date = {_LAST_DATE_SQL} QUALIFY position <= 20"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by confirmed cases on the latest date in the dataset."""
    return leaders.get_top_countries(load_daily(spark, data_dir))


FATALITY_RATE_LATEST_SQL = f"""
    SELECT rank() OVER (ORDER BY case_fatality_rate_pct DESC NULLS LAST, country_region)::INT
        AS position, *
    FROM (SELECT country_region, confirmed, deaths,
                 {rounded_percent_sql("deaths", "confirmed")} AS case_fatality_rate_pct
          FROM ({FATALITY_RATE_SERIES_SQL}) WHERE date = {_LAST_DATE_SQL})
    QUALIFY position <= 20"""


def fatality_rate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by case fatality rate on the latest date in the dataset."""
    return leaders.get_top_fatality_rates(load_daily(spark, data_dir))


PEAK_DAYS_SQL = f"""
    SELECT rank() OVER (ORDER BY peak_new_cases DESC, country_region)::INT AS position, *
    FROM (SELECT country_region, first(date ORDER BY new_cases DESC, date) AS peak_date,
                 max(new_cases) AS peak_new_cases
          FROM ({DERIVED_NEW_CASES_SQL})
          WHERE case_type = 'Confirmed' AND new_cases IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 20"""


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by peak daily increase in confirmed cases, with the peak date."""
    return leaders.get_top_peak_days(load_daily(spark, data_dir))
