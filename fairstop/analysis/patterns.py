"""Clustering and forecasting: density clusters, daily stop profiles and expected route volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.access import filter_geolocated_stops
from fairstop.analysis.service import count_buses_per_slot, expand_calendar_per_route
from fairstop.analysis.sightings import get_stop_approaches, with_slot
from fairstop.functions.geometry import has_gps_fix
from fairstop.functions.slots import (
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    day_type,
    hour_start,
    slot_local_time,
    slot_day,
    slot_hour,
)
from fairstop.operators.density.hdbscan import hdbscan
from fairstop.operators.kmeans import with_kmeans_cluster
from fairstop.sources.scratch import materialize, materialize_with_metrics

PROFILE_PERIODS = 8
# A day's forecast weight decays with this half-life, and is reduced further if its day type differs from the target's.
HALF_LIFE_DAYS = 1.0
OTHER_DAY_TYPE_WEIGHT = 0.1


def cluster_stops_by_density(
    stops: DataFrame,
    min_samples: int = 5,
    min_cluster_size: int = 5,
    max_meters: float = 1000.0,
) -> DataFrame:
    """Cluster geolocated stops with HDBSCAN. Noise points get cluster ID -1."""
    return hdbscan(
        filter_geolocated_stops(stops), min_samples, min_cluster_size, max_meters
    ).select("stop_id", "cluster_id")


def cluster_positions_by_density(
    positions: DataFrame,
    min_samples: int = 10,
    min_cluster_size: int = 50,
    max_meters: float = 100.0,
) -> DataFrame:
    """Cluster distinct positions that have a GPS fix with HDBSCAN, to identify hubs and busy corridors."""
    distinct_positions = (
        positions.filter(has_gps_fix())
        .select("position_id", "latitude", "longitude")
        .distinct()
    )
    # Use zstd: this table is mostly unique string IDs, which Snappy cannot compress.
    gps_fixes = materialize(distinct_positions, compression="zstd")
    return hdbscan(gps_fixes, min_samples, min_cluster_size, max_meters).select(
        "position_id", "cluster_id"
    )


def build_stop_profiles(positions: DataFrame) -> DataFrame:
    """Return each stop's sighting count and `profile`: its share of sightings per three-hour period of the UTC day."""
    period_sql = f"pmod(slot, {SLOTS_PER_DAY}) DIV {SLOTS_PER_DAY // PROFILE_PERIODS}"
    shares_sql = ", ".join(
        f"count_if({period_sql} = {period}) / count(*)"
        for period in range(PROFILE_PERIODS)
    )
    sightings = (
        get_stop_approaches(positions)
        .select("stop_id", "vehicle_id", "slot")
        .distinct()
    )
    return sightings.groupBy("stop_id").agg(
        F.count("*").alias("sightings"), F.expr(f"array({shares_sql}) AS profile")
    )


def cluster_stop_profiles(positions: DataFrame, k: int = 4) -> DataFrame:
    """Cluster stops with k-means by their daily service profile, such as all-day, peak-only or evening."""
    return with_kmeans_cluster(build_stop_profiles(positions), "profile", k).drop(
        "profile"
    )


def forecast_last_day(positions: DataFrame, time_zone: str) -> DataFrame:
    """Forecast each route's `expected` hourly sightings for the last UTC day, training on the preceding days.

    The model is a weighted mean of the route's vehicles per slot at the same local hour, so it handles daylight
    saving time changes. Recent days and days of the same day type get higher weights. Slots with no data for any
    route are excluded as outages. An hour that was never observed falls back to the route's mean over all hours.
    """
    counts, metrics = materialize_with_metrics(
        count_buses_per_slot(with_slot(positions)),
        last=F.expr("coalesce(max(slot), 0)"),
    )
    holdout_day = metrics["last"] // SLOTS_PER_DAY
    is_training = F.col("slot") < holdout_day * SLOTS_PER_DAY
    training_counts = counts.filter(is_training)

    def build_time_features(slot, day_type_col: str):
        local_time = slot_local_time(slot, time_zone)
        return [
            F.hour(local_time).alias("local_hour"),
            day_type(local_time).alias(day_type_col),
        ]

    hours = positions.sparkSession.range(
        holdout_day * 24, (holdout_day + 1) * 24, numPartitions=1
    ).toDF("hour")
    targets = hours.select(
        "hour", *build_time_features(F.col("hour") * SLOTS_PER_HOUR, "target_kind")
    )
    training_slots = training_counts.select("slot").distinct()
    recency_weight = F.pow(
        0.5, (holdout_day - slot_day(F.col("slot"))) / HALF_LIFE_DAYS
    )
    day_type_weight = F.when(F.col("kind") == F.col("target_kind"), 1.0).otherwise(
        OTHER_DAY_TYPE_WEIGHT
    )
    # About one row per slot in the time range, so small enough to broadcast.
    weights = (
        training_slots.select("slot", *build_time_features(F.col("slot"), "kind"))
        .join(F.broadcast(targets), "local_hour")
        .select("slot", "hour", (recency_weight * day_type_weight).alias("weight"))
    )
    exposure = (
        hours.join(weights, "hour", "left")
        .groupBy("hour")
        .agg(F.sum("weight").alias("exposure"))
    )
    training_by_hour = training_counts.join(F.broadcast(weights), "slot").groupBy(
        "route_id", "hour"
    )
    holdout_by_hour = counts.filter(~is_training).groupBy(
        "route_id", slot_hour(F.col("slot")).alias("hour")
    )
    expected_per_slot = F.coalesce(
        F.expr("try_divide(coalesce(weighted, 0), exposure)"),
        F.col("total") / training_slots.agg(F.count("*")).scalar(),
    )
    return (
        expand_calendar_per_route(
            training_counts, exposure.selectExpr("collect_list(struct(hour, exposure))")
        )
        .join(
            training_counts.groupBy("route_id").agg(
                F.sum("vehicle_count").alias("total")
            ),
            "route_id",
        )
        .join(
            training_by_hour.agg(F.expr("sum(weight * vehicle_count) AS weighted")),
            ["route_id", "hour"],
            "left",
        )
        .join(
            holdout_by_hour.agg(F.sum("vehicle_count").alias("actual")),
            ["route_id", "hour"],
            "left",
        )
        .select(
            "route_id",
            hour_start(F.col("hour")).alias("hour_start"),
            F.expr("coalesce(actual, 0) AS actual"),
            (expected_per_slot * SLOTS_PER_HOUR).alias("expected"),
        )
    )
