"""Absolute and per-capita outcome metrics by country and county.

Totals use the maximum of each series, since revisions can lower the latest value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct, when, zeroifnull

from epitide.functions.numbers import is_finite, per_100k, percent
from epitide.model import CONFIRMED, COUNTRY_KEY, COUNTY_KEY, DEATHS
from epitide.operators.enrichment import join_by_code
from epitide.operators.joins import lookup_join
from epitide.operators.rollup import list_countries, filter_series_rows
from epitide.operators.series import (
    COVERAGE_COLUMN,
    max_for_case_type,
    get_vaccination_series,
)

# Maps each outcome rate column to its z-score column.
FEATURES = {
    "cases_per_100k": "z_cases",
    "peak_new_cases_per_100k": "z_peak",
    "cfr_percent": "z_cfr",
}
_TOTAL_COLUMNS = ("total_cases", "peak_new_cases", "total_deaths")


def compute_country_outcomes(
    daily: DataFrame, code_source: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Compute total cases, peak new cases and deaths for each country with a valid population.

    Population and GDP come from ``indicators``, the output of ``get_indicators_by_code``.

    ``daily`` does not need ISO codes, which would require a sort to add. They come from the
    distinct (country, code) pairs in ``code_source``: either the reports or a national table.
    """
    country_codes = list_countries(filter_series_rows(code_source, CONFIRMED))
    countries = country_codes.join(
        _aggregate_maxima(daily, COUNTRY_KEY), [*COUNTRY_KEY]
    )
    population = col("population_total")
    valid_indicators = indicators.filter((population > 0) & is_finite(population))
    return join_by_code(countries, valid_indicators, "inner").select(
        *countries.columns, "population_total", "gdp_per_capita_ppp"
    )


def select_country_features(outcomes: DataFrame) -> DataFrame:
    """Return the outcome rates for countries where all three are defined."""
    return _with_rates(outcomes, "population_total").select(
        *COUNTRY_KEY, "iso3166_1", *FEATURES
    )


def compute_county_features(
    county_daily: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute totals and outcome rates for counties with a positive census population."""
    census = demographics.groupBy("fips").agg(
        F.max("total_population").alias("population")
    )
    valid_census = census.filter(col("population") > 0)
    counties = lookup_join(
        _aggregate_maxima(county_daily, COUNTY_KEY), valid_census, "fips", "inner"
    )
    return _with_rates(counties, "population").select(
        *COUNTY_KEY, "population", *_TOTAL_COLUMNS, *FEATURES
    )


def standardize(df: DataFrame, columns: Mapping[str, str] = FEATURES) -> DataFrame:
    """Add z-score columns using the population standard deviation. Constant columns score 0.

    Means and standard deviations are computed eagerly and embedded as literals, so pass a
    materialized DataFrame.
    """
    stats_exprs = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in columns
    ]
    z_scores = {
        output_name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for (name, output_name), (mean, stddev) in zip(
            columns.items(), df.agg(*stats_exprs).first()
        )
    }
    return df.withColumns(z_scores)


def build_country_context(outcomes: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return cases and deaths per 100k with GDP and the latest published vaccination coverage."""
    latest_coverage = (
        get_vaccination_series(vaccinations)
        .filter(col(COVERAGE_COLUMN).isNotNull())
        .groupBy("country_region")
        .agg(
            F.max(struct(col("date").alias("vaccination_date"), COVERAGE_COLUMN)).alias(
                "latest"
            )
        )
    )
    population = col("population_total")
    return outcomes.join(latest_coverage, "country_region", "left").select(
        "country_region",
        population,
        per_100k(col("total_cases"), population).alias("cases_per_100k"),
        per_100k(col("total_deaths"), population).alias("deaths_per_100k"),
        "gdp_per_capita_ppp",
        "latest.*",
    )


def _aggregate_maxima(daily: DataFrame, area: Sequence[str]) -> DataFrame:
    cases_and_deaths = filter_series_rows(daily, area=area).filter(
        col("case_type").isin(CONFIRMED, DEATHS)
    )
    return cases_and_deaths.groupBy(*area).agg(
        max_for_case_type(CONFIRMED, "total_cases").alias("total_cases"),
        max_for_case_type(CONFIRMED, "new_cases").alias("peak_new_cases"),
        max_for_case_type(DEATHS, "total_cases").alias("total_deaths"),
    )


def _with_rates(totals: DataFrame, population_column: str) -> DataFrame:
    cases = col("total_cases")
    peak = col("peak_new_cases")
    deaths = zeroifnull("total_deaths")
    return totals.filter((cases != 0) & peak.isNotNull()).withColumns(
        {
            "total_deaths": deaths,
            "cases_per_100k": per_100k(cases, col(population_column)),
            "peak_new_cases_per_100k": per_100k(peak, col(population_column)),
            "cfr_percent": percent(deaths, cases),
        }
    )
