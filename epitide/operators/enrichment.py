"""Enrich confirmed cases with vaccination coverage, GDP per capita and population.

Every lookup is deduplicated on its join key, so duplicate lookup rows never fan out case rows.
The lookups grow with the number of countries and have no broadcast hint; Spark decides whether
to broadcast them from their measured size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from epitide.functions.numbers import nan_to_null, percent
from epitide.operators.joins import lookup_join
from epitide.operators.ranking import top_n_per_group
from epitide.operators.series import COVERAGE_COLUMN, aggregate_daily_coverage

# Indicator codes for GDP per capita at purchasing power parity and for total population.
GDP_PER_CAPITA = "WDI_NY.GDP.PCAP.PP.KD"
POPULATION = "IDS_SP.POP.TOTL"


def _observation_sort_key() -> Column:
    """Return a sort key that orders observations by date, then value, with nulls first in both."""
    return struct("date", nan_to_null(col("value")).alias("value"))


def _select_countries(geo_index: DataFrame) -> DataFrame:
    return geo_index.filter(col("level") == "Country").select("geo_id", "iso_alpha2")


def latest_indicators(
    indicators: DataFrame, keys: Sequence[str] = ("geo_id", "variable")
) -> DataFrame:
    """Return the latest observation per area and variable, even if its value is null."""
    latest = indicators.groupBy(*keys).agg(
        F.max(_observation_sort_key()).alias("newest")
    )
    return latest.select(*keys, "newest.*")


def get_country_indicators(geo_index: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return every country in the geography index with its latest GDP per capita and population."""

    def get_latest_observation(variable: str) -> Column:
        return F.max(when(col("variable") == variable, _observation_sort_key()))

    latest_values = (
        indicators.filter(col("variable").isin(GDP_PER_CAPITA, POPULATION))
        .groupBy("geo_id")
        .agg(
            get_latest_observation(GDP_PER_CAPITA).alias("gdp"),
            get_latest_observation(POPULATION).alias("population"),
        )
    )
    return (
        _select_countries(geo_index)
        .join(latest_values, "geo_id", "left")
        .select(
            "geo_id",
            "iso_alpha2",
            col("gdp.value").alias("gdp_per_capita_ppp"),
            col("population.value").alias("population_total"),
            col("population").isNotNull().alias("has_population_row"),
        )
    )


def get_latest_population(geo_index: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the latest population for each country with at least one population row."""
    countries = get_country_indicators(geo_index, indicators).filter(
        "has_population_row"
    )
    return countries.select("geo_id", "iso_alpha2", "population_total")


def get_indicators_by_code(geo_index: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return GDP and population per country code, using the lowest ``geo_id`` for shared codes."""
    countries_with_code = get_country_indicators(geo_index, indicators).filter(
        col("iso_alpha2").isNotNull()
    )
    return top_n_per_group(countries_with_code, ["iso_alpha2"], ["geo_id"], 1).select(
        "iso_alpha2", "gdp_per_capita_ppp", "population_total"
    )


def join_by_code(
    cases: DataFrame, country_lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join case rows to a lookup on country code, which shared or null codes can skew."""
    return lookup_join(
        cases, country_lookup, col("iso3166_1") == col("iso_alpha2"), how
    )


def join_vaccinations(confirmed: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Left join vaccination coverage on country name and date, without forward filling."""
    return confirmed.join(
        aggregate_daily_coverage(vaccinations), ["country_region", "date"], "left"
    )


def enrich_cases(
    confirmed: DataFrame, vaccinations: DataFrame, country_lookup: DataFrame
) -> DataFrame:
    """Add coverage and ``get_indicators_by_code`` columns to ``filter_confirmed_daily`` rows."""
    with_coverage = join_vaccinations(confirmed, vaccinations)
    return join_by_code(with_coverage, country_lookup).select(
        *confirmed.columns, COVERAGE_COLUMN, *country_lookup.columns
    )


def combine_enriched(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate enriched reports to one row per key, taking area columns from the highest code."""
    area_struct = struct(
        "iso3166_1", "iso_alpha2", "gdp_per_capita_ppp", "population_total"
    )
    combined = parts.groupBy(*keys).agg(
        F.sum("cases").alias("cases"),
        F.sum("new_cases").alias("new_cases"),
        F.max(COVERAGE_COLUMN).alias(COVERAGE_COLUMN),
        F.max(area_struct).alias("area"),
    )
    return combined.select("*", "area.*").drop("area")


def count_geo_matches(confirmed: DataFrame, geo_index: DataFrame) -> DataFrame:
    """Count each country's confirmed rows and those with no match in the geography index."""
    row_counts = confirmed.groupBy("country_region", "iso3166_1").agg(
        count("*").alias("rows")
    )
    codes = _select_countries(geo_index).select("iso_alpha2").distinct()
    unmatched_count = when(col("iso_alpha2").isNull(), col("rows")).otherwise(0)
    return (
        join_by_code(row_counts, codes)
        .groupBy("country_region")
        .agg(
            F.sum(unmatched_count).alias("unmatched_rows"),
            F.sum("rows").alias("total_rows"),
        )
    )


def match_rate(match_counts: DataFrame) -> DataFrame:
    """Aggregate ``count_geo_matches`` output into one row with the overall match rate."""
    matched_count = col("total_rows") - col("unmatched_rows")
    totals = match_counts.agg(
        zeroifnull(F.sum("total_rows")).alias("total_rows"),
        zeroifnull(F.sum(matched_count)).alias("matched_rows"),
    )
    return totals.withColumn(
        "matched_pct", percent(col("matched_rows"), col("total_rows"))
    )


def unenriched_countries(match_counts: DataFrame) -> DataFrame:
    """Return the countries from ``count_geo_matches`` with unmatched rows, sorted by name."""
    return match_counts.filter(col("unmatched_rows") > 0).orderBy("country_region")
