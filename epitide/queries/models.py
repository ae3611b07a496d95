"""Forecasting and clustering queries for countries and counties."""

from pyspark.sql import DataFrame, SparkSession

from epitide.files import materialize, stores_result
from epitide.model import N_CLUSTERS_PARAM, COUNTY_KEY, HORIZON_PARAM
from epitide.operators import clusters, forecast
from epitide.operators.outcomes import FEATURES
from epitide.plans import models
from epitide.queries.common import load_daily, create_workspace
from epitide.queries.enrichment import county_outcome_features
from epitide.sources import RawSources, Warehouse


def case_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_PARAM.default
) -> DataFrame:
    """Fit a model per country and forecast new confirmed cases for ``horizon`` days."""
    return models.build_forecasts(
        load_daily(spark, data_dir), Warehouse.scratch(spark), horizon
    )


def county_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_PARAM.default
) -> DataFrame:
    """Fit a model per county and forecast new confirmed cases for ``horizon`` days."""
    return models.build_county_forecasts(*create_workspace(spark, data_dir), horizon)


def _load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        forecast.build_histories(load_daily(spark, data_dir)), "histories"
    )


@stores_result
def case_forecast_fixed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cases per country using the default smoothing weights instead of fitted ones."""
    histories_df = _load_histories(spark, data_dir)
    weights = forecast.SmoothingWeights()
    return forecast.forecast_cases(histories_df, weights=weights).drop(*weights._fields)


@stores_result
def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each country's last 14 days and return their forecast and actual values."""
    return forecast.backtest(_load_histories(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's holdout error relative to a weekly seasonal naive baseline."""
    return forecast.compute_backtest_errors(forecast_backtest(spark, data_dir))


def _load_country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.load_country_features(RawSources(spark, data_dir))


def country_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS_PARAM.default
) -> DataFrame:
    """Cluster countries by cases per capita, peak new cases per capita and case fatality rate."""
    return clusters.cluster_areas(_load_country_features(spark, data_dir), n_clusters)


def country_clusters_repeatable(
    spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS_PARAM.default
) -> DataFrame:
    """Cluster countries using a deterministic algorithm."""
    return clusters.repeatable_clusters(
        _load_country_features(spark, data_dir), n_clusters
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country clusters and inertia for each allowed cluster count."""
    return clusters.sweep_cluster_counts(_load_country_features(spark, data_dir))


def county_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS_PARAM.default
) -> DataFrame:
    """Cluster counties by cases per capita, peak new cases per capita and case fatality rate."""
    features_df = county_outcome_features(spark, data_dir).select(
        *COUNTY_KEY, *FEATURES
    )
    return clusters.cluster_areas(features_df, n_clusters, COUNTY_KEY)
