"""Compare scheduled service with observed service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.service import count_buses_per_slot
from fairstop.analysis.sightings import with_slot
from fairstop.functions.slots import (
    SLOT_MINUTES,
    SLOT_SECONDS,
    SLOTS_PER_DAY,
    slot_local_time,
)
from fairstop.functions.values import parse_gtfs_time
from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import materialize, materialize_with_metrics

# The `service_id` for each day of the week, starting on Monday.
SERVICE_DAYS = ("Weekday",) * 5 + ("Saturday", "Sunday")


def compute_daily_delivery(
    trips: DataFrame, stop_times: DataFrame, positions: DataFrame, time_zone: str
) -> DataFrame:
    """Sum active scheduled trips, observed buses and their per-slot minimum by route and local date.

    A trip is active from its first parseable departure (inclusive) to its last (exclusive). Its times are measured
    from noon minus twelve hours on its service day, which is midnight except on DST transitions, and may extend
    into later days. Slots with no collected data are excluded, so a feed outage does not count as missed service.
    """
    trip_key = ["feed_rank", "trip_id"]
    departure_slot = F.ceil(parse_gtfs_time("departure_time") / SLOT_SECONDS)
    trip_spans = stop_times.groupBy(trip_key).agg(
        F.min(departure_slot).alias("first"), F.max(departure_slot).alias("stop")
    )
    scheduled_trips = (
        trips.select(*trip_key, "route_id", "service_id")
        .distinct()
        .join(trip_spans.filter("first < stop"), trip_key)
    )
    trip_slots = scheduled_trips.selectExpr(
        "route_id", "service_id", "explode(sequence(first, stop - 1)) AS offset"
    )
    trip_counts, metrics = materialize_with_metrics(
        trip_slots.groupBy(trip_slots.columns).count(), latest=F.max("offset")
    )
    observed = materialize(count_buses_per_slot(with_slot(positions)))
    calendar = _compute_service_day_offsets(
        observed.select("slot").distinct(),
        time_zone,
        (metrics["latest"] or 0) // SLOTS_PER_DAY + 1,
    )
    scheduled = lookup_join(
        trip_counts, calendar, ["service_id", "offset"], "inner", fans_out=True
    )
    return (
        scheduled.selectExpr("route_id", "slot", "count AS due", "0L AS seen")
        .union(observed.selectExpr("route_id", "slot", "0L", "vehicle_count"))
        .groupBy("route_id", "slot")
        .agg(F.sum("due").alias("due"), F.sum("seen").alias("seen"))
        .filter("due + seen > 0")
        .groupBy(
            "route_id",
            slot_local_time(F.col("slot"), time_zone).cast("date").alias("local_date"),
        )
        .agg(
            *map(
                F.expr,
                (
                    "sum(due) AS scheduled",
                    "sum(seen) AS observed",
                    "sum(least(due, seen)) AS delivered",
                ),
            )
        )
        .withColumn("delivered_share", F.try_divide("delivered", "scheduled"))
    )


def _compute_service_day_offsets(
    slots: DataFrame, time_zone: str, lookback_days: int
) -> DataFrame:
    """For each `slot` and candidate service day, return the `service_id` and the offset in slots from the day's start."""
    local_date = slot_local_time(F.col("slot"), time_zone).cast("date")
    slot_days = slots.select(
        "slot",
        F.explode(F.sequence(local_date - lookback_days, local_date + 1)).alias("day"),
    )
    noon_utc = F.convert_timezone(
        F.lit(time_zone),
        F.lit("UTC"),
        F.expr("CAST(day AS timestamp_ntz) + INTERVAL 12 HOURS"),
    )
    noon_epoch_minutes = F.timestamp_diff(
        "MINUTE", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), noon_utc
    )
    first_slot = F.floor(noon_epoch_minutes / SLOT_MINUTES) - SLOTS_PER_DAY // 2
    service_id = F.lit(list(SERVICE_DAYS))[F.weekday("day")]
    return slot_days.select(
        "slot",
        service_id.alias("service_id"),
        (F.col("slot") - first_slot).alias("offset"),
    )
