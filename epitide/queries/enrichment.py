"""Queries that enrich case data with population, GDP and vaccination coverage."""

from pyspark.sql import DataFrame, SparkSession

from epitide.files import materialize, stores_result
from epitide.model import COUNTY_KEY
from epitide.operators import enrichment, outcomes, rollup
from epitide.plans import models
from epitide.plans.enrichment import build_enriched
from epitide.queries.common import (
    DAILY_COVERAGE_SQL,
    reports,
    series_sql,
    source,
    create_workspace,
)
from epitide.queries.national import CONFIRMED_DAILY_SQL, confirmed_daily
from epitide.sources import RawSources

LATEST_INDICATORS_SQL = """
    SELECT DISTINCT ON (geo_id, variable) *
    FROM (SELECT geo_id, variable, date, if(isnan(value), NULL, value) AS value FROM indicators)
    ORDER BY date DESC NULLS LAST, value DESC NULLS LAST"""


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each area and indicator."""
    return enrichment.latest_indicators(source(spark, data_dir, "indicators"))


COUNTRY_INDICATORS_SQL = f"""
    SELECT geo_id, iso_alpha2,
           max(value) FILTER (variable = '{enrichment.GDP_PER_CAPITA}') AS gdp_per_capita_ppp,
           max(value) FILTER (variable = '{enrichment.POPULATION}') AS population_total,
           count(*) FILTER (variable = '{enrichment.POPULATION}') > 0 AS has_population_row
    FROM geo_index LEFT JOIN ({LATEST_INDICATORS_SQL}) USING (geo_id)
    WHERE level = 'Country' GROUP BY geo_id, iso_alpha2"""


def country_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest GDP per capita and population for each country in the geography index."""
    sources = RawSources(spark, data_dir)
    return enrichment.get_country_indicators(
        sources.read("geo_index"), sources.read("indicators")
    )


LATEST_POPULATION_SQL = f"""
    SELECT geo_id, iso_alpha2, population_total FROM ({COUNTRY_INDICATORS_SQL})
    WHERE has_population_row"""


def latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest population for each country that has a population record."""
    sources = RawSources(spark, data_dir)
    return enrichment.get_latest_population(
        sources.read("geo_index"), sources.read("indicators")
    )


_AREAS_SQL = (
    f"SELECT DISTINCT ON (iso_alpha2) * FROM ({COUNTRY_INDICATORS_SQL}) ORDER BY geo_id"
)

ENRICHED_CASES_SQL = f"""
    SELECT c.*, people_fully_vaccinated_per_hundred, iso_alpha2, gdp_per_capita_ppp,
           population_total
    FROM ({CONFIRMED_DAILY_SQL}) c LEFT JOIN ({DAILY_COVERAGE_SQL}) USING (country_region, date)
    LEFT JOIN ({_AREAS_SQL}) ON iso3166_1 = iso_alpha2"""


def enriched_cases_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write confirmed cases enriched with coverage, GDP and population; return match statistics."""
    return build_enriched(*create_workspace(spark, data_dir))


def _count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    geo_index_df = source(spark, data_dir, "geo_index")
    return enrichment.count_geo_matches(confirmed_daily(spark, data_dir), geo_index_df)


ENRICHMENT_MATCH_RATE_SQL = f"""
    SELECT count(*) AS total_rows, count(iso_alpha2) AS matched_rows,
           100 * matched_rows / nullif(total_rows, 0) AS matched_pct
    FROM ({ENRICHED_CASES_SQL})"""


def enrichment_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of national confirmed rows whose code is in the geography index."""
    return enrichment.match_rate(_count_matches(spark, data_dir))


UNENRICHED_COUNTRIES_SQL = f"""
    SELECT country_region, count(*) - count(iso_alpha2) AS unmatched_rows, count(*) AS total_rows
    FROM ({ENRICHED_CASES_SQL}) GROUP BY country_region HAVING unmatched_rows > 0"""


def unenriched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with confirmed rows that have no match in the geography index."""
    return enrichment.unenriched_countries(_count_matches(spark, data_dir))


def _maxima_sql(area_key: str) -> str:
    return f"""
        SELECT {area_key}, max(s.iso3166_1) FILTER (case_type = 'Confirmed') AS iso3166_1,
               max(s.total_cases) FILTER (case_type = 'Confirmed') AS total_cases,
               max(s.new_cases) FILTER (case_type = 'Confirmed') AS peak_new_cases,
               max(s.total_cases) FILTER (case_type = 'Deaths') AS total_deaths
        FROM ({series_sql(area=area_key)}) s GROUP BY {area_key}"""


def _rates_sql(population_col: str) -> str:
    return f"""total_cases / {population_col} * 1e5 AS cases_per_100k,
        peak_new_cases / {population_col} * 1e5 AS peak_new_cases_per_100k,
        coalesce(total_deaths, 0) / total_cases * 100 AS cfr_percent"""


COUNTRY_OUTCOMES_SQL = f"""
    SELECT m.*, population_total
    FROM ({_maxima_sql("country_region")}) m JOIN ({_AREAS_SQL}) ON iso3166_1 = iso_alpha2
    WHERE population_total > 0 AND isfinite(population_total)"""


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.load_country_outcomes(RawSources(spark, data_dir))


def country_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cases, peak daily new cases, deaths and population for each country."""
    return _load_outcomes(spark, data_dir).drop("gdp_per_capita_ppp")


_Z_SCORES_SQL = ", ".join(
    f"""if(min({rate_col}) OVER () = max({rate_col}) OVER (), 0,
           ({rate_col} - avg({rate_col}) OVER ()) / stddev_pop({rate_col}) OVER ()) AS {score_col}"""
    for rate_col, score_col in outcomes.FEATURES.items()
)
OUTCOME_FEATURES_SQL = f"""
    SELECT *, {_Z_SCORES_SQL}
    FROM (SELECT country_region, iso3166_1, {_rates_sql("population_total")}
          FROM ({COUNTRY_OUTCOMES_SQL}) WHERE total_cases <> 0 AND peak_new_cases IS NOT NULL)"""


@stores_result
def outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three outcome rates used to cluster countries, both raw and standardized."""
    features_df = models.load_country_features(RawSources(spark, data_dir))
    return outcomes.standardize(materialize(features_df, "features"))


COUNTRY_CONTEXT_SQL = f"""
    SELECT country_region, o.population_total,
           total_cases / o.population_total * 1e5 AS cases_per_100k,
           total_deaths / o.population_total * 1e5 AS deaths_per_100k, gdp_per_capita_ppp,
           date AS vaccination_date, people_fully_vaccinated_per_hundred
    FROM ({COUNTRY_OUTCOMES_SQL}) o JOIN ({_AREAS_SQL}) ON iso3166_1 = iso_alpha2
    LEFT JOIN (SELECT DISTINCT ON (country_region) * FROM ({DAILY_COVERAGE_SQL})
               WHERE people_fully_vaccinated_per_hundred IS NOT NULL ORDER BY date DESC)
        USING (country_region)"""


def country_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case and death rates, GDP per capita and latest vaccination coverage by country."""
    vaccinations_df = source(spark, data_dir, "vaccinations")
    return outcomes.build_country_context(
        _load_outcomes(spark, data_dir), vaccinations_df
    )


COUNTY_OUTCOME_FEATURES_SQL = f"""
    SELECT country_region, fips, population, total_cases, peak_new_cases,
           coalesce(total_deaths, 0) AS total_deaths, {_rates_sql("population")}
    FROM ({_maxima_sql("country_region, fips")})
    JOIN (SELECT fips, max(total_population) AS population FROM demographics GROUP BY ALL)
        USING (fips)
    WHERE population > 0 AND total_cases <> 0 AND peak_new_cases IS NOT NULL"""


def county_outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and outcome rates for each county using its census population."""
    county_daily_df = rollup.aggregate_daily_totals(
        reports(spark, data_dir), COUNTY_KEY
    )
    return outcomes.compute_county_features(
        county_daily_df, source(spark, data_dir, "demographics")
    )
