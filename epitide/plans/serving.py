"""Build API responses and chart data from the stored national table, never the raw reports."""

from pyspark.sql import DataFrame

from epitide.model import CONFIRMED
from epitide.operators import dashboard, requests, rollup
from epitide.plans.models import build_forecasts
from epitide.session import run_concurrently
from epitide.sources import Warehouse


def build_serving_tables(
    api_requests: DataFrame, vaccinations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store the responses to all read requests, the country list and the dashboard panels.

    Returns the responses. Raises ``TableNotReady`` if the national table has not been built.
    """
    daily = warehouse.national_daily.read()
    responses, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            "served/responses",
            requests.build_responses(api_requests, daily, vaccinations),
        ),
        lambda: warehouse.save("served/countries", rollup.list_countries(daily)),
        lambda: warehouse.save(
            "served/panels", dashboard.build_dashboard_panels(daily, vaccinations)
        ),
    )
    return responses


def build_infection_panel(
    warehouse: Warehouse, with_forecast: bool = True
) -> DataFrame:
    """Store and return the infection chart data for every country and preset.

    With ``with_forecast``, includes the stored forecasts, which incremental refreshes keep up to
    date. They are fitted first if the forecasts table does not exist.
    """
    daily = warehouse.national_daily.read()
    forecasts = None
    if with_forecast:
        if not warehouse.forecasts.exists():
            build_forecasts(warehouse.national_partitions(CONFIRMED), warehouse)
        forecasts = warehouse.forecasts.read()
    return warehouse.save(
        "served/infection_panel", dashboard.infection_panel(daily, forecasts)
    )
