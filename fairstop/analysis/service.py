"""Route- and stop-level service metrics computed from vehicle positions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstop.analysis.positions import active_routes
from fairstop.analysis.sightings import (
    get_stop_approaches,
    count_sightings,
    sightings_per_slot,
    get_observed_slots,
    with_slot,
)
from fairstop.functions.slots import (
    SLOT_MINUTES,
    day_type,
    slot_local_time,
    slot_date,
    slot_hour,
    slot_start,
)
from fairstop.operators.ranking import with_tier
from fairstop.operators.sequences import PartitionedSequences
from fairstop.sources.scratch import materialize

MAX_PAUSE_MINUTES = 30


def route_overview(
    positions: DataFrame, routes: DataFrame, tier: str | None = None
) -> DataFrame:
    """Return the distinct vehicle count and service tier of every active or observed route."""
    route_vehicles = positions.select("route_id", "vehicle_id").unionByName(
        active_routes(routes), allowMissingColumns=True
    )
    counts = route_vehicles.groupBy("route_id").agg(
        F.count_distinct("vehicle_id").alias("vehicle_count")
    )
    return with_tier(counts, F.col("vehicle_count"), tier)


def count_buses_per_slot(slotted_positions: DataFrame) -> DataFrame:
    """Count distinct vehicles for each `route_id` and `slot` present in the input."""
    return slotted_positions.groupBy("route_id", "slot").agg(
        F.count_distinct("vehicle_id").alias("vehicle_count")
    )


def route_activity(positions: DataFrame, route_id: str | None = None) -> DataFrame:
    """Count vehicles per route for every slot in the history. `polled` distinguishes an idle route from an outage."""
    selected_positions = (
        positions
        if route_id is None
        else positions.filter(F.col("route_id") == route_id)
    )
    counts = materialize(count_buses_per_slot(with_slot(selected_positions)))
    polled_slots = (
        counts.select("slot").distinct()
        if route_id is None
        else get_observed_slots(positions)
    )
    calendar = polled_slots.agg(
        F.expr("collect_list(slot) AS seen"),
        F.expr("sequence(min(slot), max(slot)) AS due"),
    ).selectExpr(
        """concat(transform(seen, s -> struct(s AS slot, true AS polled)),
                      transform(array_except(due, seen), s -> struct(s AS slot, false AS polled)))"""
    )
    time_series = expand_calendar_per_route(counts, calendar).join(
        counts, ["route_id", "slot"], "left"
    )
    return time_series.select(
        "route_id",
        slot_start(F.col("slot")).alias("collected_at"),
        F.expr("coalesce(vehicle_count, 0) AS vehicle_count"),
        "polled",
    )


def compute_hourly_profile(positions: DataFrame, time_zone: str) -> DataFrame:
    """Compute each route's mean vehicle count by local hour and day type, averaged over observed slots."""
    local_time = slot_local_time(F.col("slot"), time_zone)
    hour_keys = [
        day_type(local_time).alias("day_type"),
        F.hour(local_time).alias("local_hour"),
    ]
    counts = materialize(count_buses_per_slot(with_slot(positions)))
    slots_per_hour = (
        counts.select("slot")
        .distinct()
        .groupBy(*hour_keys)
        .agg(F.count("*").alias("observed_slots"))
    )
    hourly_sightings = counts.groupBy("route_id", *hour_keys).agg(
        F.sum("vehicle_count").alias("seen")
    )
    return (
        expand_calendar_per_route(
            positions, slots_per_hour.selectExpr("collect_list(struct(*))")
        )
        .join(hourly_sightings, ["route_id", "day_type", "local_hour"], "left")
        .selectExpr("* EXCEPT (seen)", "coalesce(seen, 0) AS sightings")
        .withColumn("mean_vehicles", F.expr("sightings / observed_slots"))
    )


def expand_calendar_per_route(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode `calendar`, a single array whose size is bounded by the time span, for each distinct route in `df`."""
    # A few routes explode into many rows, so repartition explicitly to prevent size-based partition coalescing.
    routes = (
        df.select("route_id")
        .distinct()
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    return routes.withColumn("entries", calendar.scalar()).selectExpr(
        "route_id", "inline(entries)"
    )


def count_stop_sightings(positions: DataFrame) -> DataFrame:
    """Count sightings per stop across all routes. Stops with no sightings are omitted."""
    return get_stop_approaches(positions).groupBy("stop_id").agg(count_sightings())


def stop_frequency(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute sightings, frequency and service tier for all `stops`, including those with no sightings."""
    counts = (
        stops.select("stop_id")
        .join(count_stop_sightings(positions), "stop_id", "left")
        .fillna(0, ["sightings"])
    )
    return with_tier(
        counts.select("*", sightings_per_slot(positions)), F.col("sightings")
    )


def direction_frequency(positions: DataFrame) -> DataFrame:
    """Compute sightings and frequency per route, direction and stop. A null direction forms its own group."""
    counts = (
        get_stop_approaches(positions)
        .groupBy("route_id", "direction_ref", "stop_id")
        .agg(count_sightings())
    )
    return counts.select("*", sightings_per_slot(positions))


def daily_stop_service(positions: DataFrame) -> DataFrame:
    """Count sightings, served slots and routes per stop and UTC day."""
    return (
        get_stop_approaches(positions)
        .groupBy("stop_id", slot_date(F.col("slot")).alias("service_date"))
        .agg(
            count_sightings(),
            F.count_distinct("slot").alias("slots_served"),
            F.count_distinct("route_id").alias("route_count"),
        )
    )


def compute_sighting_gaps(positions: DataFrame) -> DataFrame:
    """Summarize the gaps, in minutes, between each stop's consecutive served slots.

    Slots are deduplicated first, so even the busiest stop has at most 96 rows per day in its window partition.
    """
    gap_minutes = (
        F.col("slot")
        - F.lag("slot").over(Window.partitionBy("stop_id").orderBy("slot"))
    ) * SLOT_MINUTES
    served_slots = get_stop_approaches(positions).select("stop_id", "slot").distinct()
    return (
        served_slots.withColumn("gap", gap_minutes)
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("slots_served"),
            F.avg("gap").alias("mean_gap_minutes"),
            F.median("gap").alias("median_gap_minutes"),
            F.max("gap").alias("max_gap_minutes"),
        )
    )


def scheduled_vs_observed(stop_times: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare scheduled trip counts with sightings for every route and stop that has either."""
    join_keys = ["route_id", "stop_id"]
    scheduled = (
        stop_times.distinct()
        .groupBy(join_keys)
        .agg(F.count("*").alias("scheduled_trips"))
    )
    observed = get_stop_approaches(positions).groupBy(join_keys).agg(count_sightings())
    status_expr = """CASE WHEN sightings IS NULL THEN 'scheduled_only'
                     WHEN scheduled_trips IS NULL THEN 'observed_only'
                     ELSE 'both' END"""
    return (
        scheduled.join(observed, join_keys, "full")
        .withColumn("status", F.expr(status_expr))
        .fillna(0)
    )


def compute_bunching(positions: DataFrame) -> DataFrame:
    """Compute each route's share of sightings where multiple buses have the same direction, next stop and slot."""
    grouped_approaches = get_stop_approaches(positions).groupBy(
        "route_id", "direction_ref", "stop_id", "slot"
    )
    return (
        grouped_approaches.agg(F.count_distinct("vehicle_id").alias("buses"))
        .groupBy("route_id")
        .agg(
            F.sum("buses").alias("sightings"),
            F.expr("sum(if(buses > 1, buses, 0)) AS bunched_sightings"),
            F.max("buses").alias("largest_bunch"),
        )
        .withColumn("bunched_share", F.expr("bunched_sightings / sightings"))
    )


def is_within_max_pause(
    previous: Column, current: Column, max_pause_minutes: int = MAX_PAUSE_MINUTES
) -> Column:
    """Return whether the slots of two rows start at most `max_pause_minutes` apart."""
    return (current["slot"] - previous["slot"]) * SLOT_MINUTES <= max_pause_minutes


def vehicle_runs(
    positions: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES
) -> DataFrame:
    """Sessionize each vehicle's positions into numbered runs, split on route changes and gaps over `max_pause_minutes`."""

    def is_same_run(previous: Column, current: Column) -> Column:
        return (previous["route_id"] == current["route_id"]) & is_within_max_pause(
            previous, current, max_pause_minutes
        )

    slotted_positions = with_slot(positions.filter("vehicle_id IS NOT NULL"))
    fields = ["collected_at", "position_id", "route_id", "slot"]
    runs = PartitionedSequences.of(
        slotted_positions, ["vehicle_id"], fields, slot_hour(F.col("slot"))
    ).runs(is_same_run)
    return runs.selectExpr(
        "vehicle_id",
        "run_no",
        "first.route_id",
        "first.collected_at AS started_at",
        "last.collected_at AS ended_at",
        "size AS position_count",
    )


def compare_periods(positions: DataFrame, change_at: datetime) -> DataFrame:
    """Compare each stop's frequency before `change_at` and from it onward, classifying the change in `verdict`."""
    is_after = (F.col("collected_at") >= F.lit(change_at)).alias("after")
    period_aggs = [
        F.expr("count_if(NOT after) AS before"),
        F.expr("count_if(after) AS after"),
    ]
    slot_counts = (
        with_slot(positions)
        .select("slot", is_after)
        .distinct()
        .agg(*period_aggs)
        .selectExpr("struct(*)")
    )
    sightings_by_stop = (
        get_stop_approaches(positions)
        .select("stop_id", "vehicle_id", "slot", is_after)
        .distinct()
        .groupBy("stop_id")
    )
    # Cross-multiply the integer counts to compare the two ratios without floating-point error.
    trend_expr = "CAST(after AS decimal(19)) * slots.before - CAST(before AS decimal(19)) * slots.after"
    return (
        sightings_by_stop.agg(*period_aggs)
        .withColumn("slots", slot_counts.scalar())
        .selectExpr(
            "stop_id",
            "coalesce(try_divide(before, slots.before), 0) AS frequency_before",
            "coalesce(try_divide(after, slots.after), 0) AS frequency_after",
            "frequency_after - frequency_before AS frequency_change",
            f"""CASE WHEN before = 0 THEN 'added'
                     WHEN after = 0 THEN 'removed'
                     WHEN {trend_expr} > 0 THEN 'increased'
                     WHEN {trend_expr} < 0 THEN 'decreased'
                     ELSE 'unchanged' END AS verdict""",
        )
    )
