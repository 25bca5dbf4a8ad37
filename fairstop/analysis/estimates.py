"""Approximate service metrics from mergeable sketches, for histories too large to rescan or sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstop.analysis.sightings import get_stop_approaches, count_sightings
from fairstop.functions.slots import slot_date, utc_date
from fairstop.sources.scratch import materialize

# 2^14 registers: at most 8 KB per sketch, with a standard error under 1%.
SKETCH_LOG_REGISTERS = 14
# Quantile rank error is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000


def build_fleet_sketches(positions: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of vehicle IDs per route and UTC day."""
    return (
        positions.filter("vehicle_id IS NOT NULL")
        .groupBy("route_id", utc_date().alias("service_date"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("vehicle_id"), SKETCH_LOG_REGISTERS).alias(
                "sketch"
            )
        )
    )


def estimate_fleet_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per route and day, per route, per day and overall.

    Filter `sketches` first to restrict the date range.
    """
    return (
        sketches.cube("route_id", "service_date")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'route_day', 'route', 'day', 'all') AS level"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS vehicle_estimate"),
        )
        .select("level", "route_id", "service_date", "vehicle_estimate")
    )


def estimate_headway_quantiles(positions: DataFrame) -> DataFrame:
    """Estimate each route's p50, p90 and p99 headway: the seconds between consecutive sightings at the same stop.

    Only the first row of each slot is used, so a (route, stop) window partition has at most 96 rows per day.
    """
    grouped_by_slot = get_stop_approaches(positions).groupBy(
        "route_id", "stop_id", "slot"
    )
    first_sightings = grouped_by_slot.agg(
        F.min(F.unix_micros("collected_at")).alias("micros")
    )
    previous_micros = F.lag("micros").over(
        Window.partitionBy("route_id", "stop_id").orderBy("slot")
    )
    headways = first_sightings.select(
        "route_id", ((F.col("micros") - previous_micros) / 1e6).alias("gap")
    ).filter("gap IS NOT NULL")
    quantiles = F.percentile_approx("gap", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        headways.groupBy("route_id")
        .agg(F.count("*").alias("gap_count"), quantiles.alias("q"))
        .selectExpr(
            "route_id",
            "gap_count",
            "q[0] AS p50_seconds",
            "q[1] AS p90_seconds",
            "q[2] AS p99_seconds",
        )
    )


def assign_daily_stop_tiers(positions: DataFrame) -> DataFrame:
    """Assign a service tier to each stop seen on a UTC day, using that day's approximate terciles of sightings."""
    service_date = slot_date(F.col("slot")).alias("service_date")
    counts = materialize(
        get_stop_approaches(positions)
        .groupBy(service_date, "stop_id")
        .agg(count_sightings())
    )
    terciles = F.percentile_approx("sightings", [1 / 3, 2 / 3], QUANTILE_ACCURACY)
    daily_cutoffs = counts.groupBy("service_date").agg(terciles.alias("cuts"))
    return counts.join(F.broadcast(daily_cutoffs), "service_date").selectExpr(
        "* EXCEPT (cuts)",
        "cuts[0] AS low_cut",
        "cuts[1] AS high_cut",
        """CASE WHEN sightings <= cuts[0] THEN 'Low'
                WHEN sightings <= cuts[1] THEN 'Medium'
                ELSE 'High' END AS service_quality_tier""",
    )
