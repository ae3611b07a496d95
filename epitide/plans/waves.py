"""Build and incrementally refresh the trend flag and wave tables."""

from pyspark.sql import DataFrame

from epitide.operators.waves import detect_waves, trend_flags
from epitide.sources import Warehouse


def build_flags(daily: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the snapshot of smoothed series and their trend flags."""
    return warehouse.trend_flags.replace(trend_flags(daily))


def build_waves(warehouse: Warehouse) -> DataFrame:
    """Detect waves from the stored trend flags, then overwrite and return the waves table."""
    return warehouse.waves.replace(detect_waves(warehouse.trend_flags.read()))


def redo_waves(warehouse: Warehouse, countries: DataFrame, daily: DataFrame) -> None:
    """Recompute trend flags and waves for ``countries``, skipping tables that do not exist.

    ``daily`` must contain all national rows for those countries.
    """
    flags = trend_flags(daily)
    if warehouse.trend_flags.exists():
        warehouse.trend_flags.replace_groups(countries, flags)
    if warehouse.waves.exists():
        warehouse.waves.replace_groups(countries, detect_waves(flags))
