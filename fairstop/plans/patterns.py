"""Clustering and forecasting on stops and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import patterns
from fairstop.settings import DEFAULTS, Settings
from fairstop.study import Study


def hdbscan_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feed stops by density, labelling isolated stops as noise (-1)."""
    return patterns.cluster_stops_by_density(Study(spark, data_dir).feed_stops)


def hdbscan_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster observed bus positions by density to identify hubs and busy corridors."""
    return patterns.cluster_positions_by_density(
        Study(spark, data_dir, settings).positions
    )


def stop_profile_clusters(
    spark: SparkSession, data_dir: str, k: int = 4, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group stops into `k` clusters by their time-of-day service profile."""
    return patterns.cluster_stop_profiles(Study(spark, data_dir, settings).positions, k)


def forecast_route_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare forecast and actual hourly volume per route on the last day.

    This helps distinguish low activity from missing data.
    """
    return patterns.forecast_last_day(
        Study(spark, data_dir, settings).positions, settings.time_zone
    )
