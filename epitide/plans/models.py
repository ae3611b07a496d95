"""Fit and store forecasts and clusters."""

from pyspark.sql import DataFrame

from epitide.files import materialized, scratch_scope
from epitide.model import N_CLUSTERS_PARAM, COUNTY_KEY, HORIZON_PARAM
from epitide.operators import forecast, outcomes
from epitide.operators.clusters import cluster_areas
from epitide.operators.rollup import aggregate_daily_totals
from epitide.plans.enrichment import load_indicators_by_code
from epitide.sources import RawSources, Warehouse


def build_forecasts(
    daily: DataFrame, warehouse: Warehouse, horizon: int = HORIZON_PARAM.default
) -> DataFrame:
    """Overwrite and return country forecasts, recording those skipped for insufficient history."""
    HORIZON_PARAM.check(horizon)
    with materialized(forecast.build_histories(daily), "histories") as histories:
        warehouse.skipped_forecasts.replace(forecast.find_short_histories(histories))
        return warehouse.forecasts.replace(
            forecast.forecast_cases(histories, horizon), horizon=horizon
        )


def redo_forecasts(
    warehouse: Warehouse, countries: DataFrame, daily: DataFrame
) -> None:
    """Refit the forecasts for ``countries`` if the forecasts table exists.

    ``daily`` must contain all national rows for those countries.
    """
    table = warehouse.forecasts
    if table.exists():
        with materialized(forecast.build_histories(daily), "histories") as histories:
            warehouse.skipped_forecasts.replace_groups(
                countries, forecast.find_short_histories(histories)
            )
            table.replace_groups(
                countries, forecast.forecast_cases(histories, **table.settings())
            )


def build_county_forecasts(
    sources: RawSources, warehouse: Warehouse, horizon: int = HORIZON_PARAM.default
) -> DataFrame:
    """Overwrite and return county forecasts, recording those skipped for insufficient history."""
    HORIZON_PARAM.check(horizon)
    sources.check("case_reports")
    daily = aggregate_daily_totals(sources.read("case_reports"), COUNTY_KEY)
    with materialized(
        forecast.build_histories(daily, COUNTY_KEY), "histories"
    ) as histories:
        warehouse.save(
            "findings/skipped_county_forecasts",
            forecast.find_short_histories(histories, COUNTY_KEY),
        )
        return warehouse.save(
            "county_forecasts", forecast.forecast_cases(histories, horizon, COUNTY_KEY)
        )


def load_country_outcomes(
    sources: RawSources, daily: DataFrame | None = None
) -> DataFrame:
    """Compute per-country outcomes from ``daily``, or from the raw reports if it is omitted."""
    if daily is None:
        reports = sources.read("case_reports")
        return outcomes.compute_country_outcomes(
            aggregate_daily_totals(reports), reports, load_indicators_by_code(sources)
        )
    return outcomes.compute_country_outcomes(
        daily, daily, load_indicators_by_code(sources)
    )


def load_country_features(
    sources: RawSources, daily: DataFrame | None = None
) -> DataFrame:
    """Return the rates from ``load_country_outcomes``, based on the latest population figures."""
    return outcomes.select_country_features(load_country_outcomes(sources, daily))


def build_clusters(
    daily: DataFrame,
    sources: RawSources,
    warehouse: Warehouse,
    n_clusters: int = N_CLUSTERS_PARAM.default,
) -> DataFrame:
    """Overwrite and return each country's cluster assignment and unscaled outcome rates."""
    with scratch_scope():
        clustered = cluster_areas(load_country_features(sources, daily), n_clusters)
        return warehouse.result("clusters").replace(clustered, n_clusters=n_clusters)


def redo_clusters(sources: RawSources, warehouse: Warehouse) -> None:
    """Recluster all countries if the clusters table exists.

    A full refit is needed because a single changed value can move every centroid.
    """
    table = warehouse.result("clusters")
    if table.exists():
        build_clusters(
            warehouse.national_daily.read(), sources, warehouse, **table.settings()
        )
