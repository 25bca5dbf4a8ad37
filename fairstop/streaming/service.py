"""Streaming aggregations of service metrics per route, stop and neighbourhood."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairstop.analysis.positions import parse_positions_from_responses
from fairstop.analysis.sightings import count_sightings, with_slot
from fairstop.functions.slots import hour_start, slot_hour, slot_start, utc_date
from fairstop.functions.values import normalize_stop_id
from fairstop.operators.containment import PolygonIndex
from fairstop.schemas import TableSpec
from fairstop.sources.tables import StoredTable
from fairstop.streaming.ledger import Ledger
from fairstop.streaming.runs import SLOT_TRIGGER_INTERVAL, StreamRun


def _count_buses(facts: DataFrame) -> DataFrame:
    by_slot = facts.groupBy(
        "hour", "route_id", slot_start(F.col("slot")).alias("slot_start")
    )
    return by_slot.agg(F.count_distinct("vehicle_id").alias("vehicle_count"))


def _count_stop_sightings(facts: DataFrame) -> DataFrame:
    """Count sightings per stop and hour, adding a null-`stop_id` row with each hour's observed slot count."""
    by_stop = facts.filter("stop_id IS NOT NULL").groupBy("hour", "stop_id")
    stop_counts = by_stop.agg(
        count_sightings(), F.max("collected_at").alias("last_seen_at")
    )
    slot_counts = facts.groupBy("hour").agg(
        F.count_distinct("slot").alias("observed_slots")
    )
    return stop_counts.unionByName(slot_counts, allowMissingColumns=True)


def _count_neighbourhood_sightings(facts: DataFrame) -> DataFrame:
    by_hour = facts.groupBy(
        "hour", "nta_code", hour_start(F.col("hour")).alias("hour_start")
    )
    return by_hour.agg(
        count_sightings(), F.count_distinct("route_id").alias("route_count")
    )


ROUTE_ACTIVITY = Ledger(
    "route_activity",
    facts={"route_id": "string", "slot": "bigint", "vehicle_id": "string"},
    summary={
        "route_id": "string",
        "slot_start": "timestamp",
        "vehicle_count": "bigint",
    },
    summarize=_count_buses,
)
CLOSED_SLOTS = TableSpec("closed_slots", ROUTE_ACTIVITY.summary, partition="day")
STOP_SIGHTINGS = Ledger(
    "stop_sightings",
    facts={
        "stop_id": "string",
        "slot": "bigint",
        "vehicle_id": "string",
        "collected_at": "timestamp",
    },
    summary={
        "stop_id": "string",
        "sightings": "bigint",
        "last_seen_at": "timestamp",
        "observed_slots": "bigint",
    },
    summarize=_count_stop_sightings,
)
NEIGHBORHOOD_SERVICE = Ledger(
    "neighborhood_service",
    facts={
        "nta_code": "string",
        "slot": "bigint",
        "vehicle_id": "string",
        "route_id": "string",
    },
    summary={
        "nta_code": "string",
        "hour_start": "timestamp",
        "sightings": "bigint",
        "route_count": "bigint",
    },
    summarize=_count_neighbourhood_sightings,
)


def start_route_activity(
    positions: DataFrame, out_dir: str, run: StreamRun
) -> StreamingQuery:
    """Start a streaming query that maintains the exact distinct bus count per route and slot."""
    facts = _with_hour(positions).select("hour", *ROUTE_ACTIVITY.facts)
    return run.start(facts, lambda batch_df: ROUTE_ACTIVITY.record(batch_df, out_dir))


def read_route_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the bus count for each route and slot that has data."""
    return ROUTE_ACTIVITY.read(spark, out_dir)


def start_closed_slots(
    positions: DataFrame, out_dir: str, run: StreamRun, lateness: str = "30 minutes"
) -> StreamingQuery:
    """Append the final bus count per route and slot once event time is `lateness` past the end of the slot.

    This suits consumers that cannot handle updates, and its state is bounded by the watermark. Rows that
    arrive after their slot has closed are dropped here; `start_route_activity` does count them.
    """
    counts = (
        positions.withWatermark("collected_at", lateness)
        .select(
            "route_id", "vehicle_id", F.window("collected_at", SLOT_TRIGGER_INTERVAL)
        )
        .dropDuplicates()
        .groupBy("route_id", "window")
        .agg(F.count("vehicle_id").alias("vehicle_count"))
        .select("route_id", F.expr("window.start AS slot_start"), "vehicle_count")
        .withColumn("day", utc_date("slot_start"))
    )
    path = StoredTable.under(positions.sparkSession, out_dir, CLOSED_SLOTS).path
    return run.start_writer(
        counts.writeStream.format("parquet").partitionBy("day").option("path", path)
    )


def read_closed_slots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the bus count for each route and slot that the watermark has passed."""
    return StoredTable.under(spark, out_dir, CLOSED_SLOTS).read().drop("day")


def start_stop_frequency(
    responses: DataFrame,
    read_routes: Callable[[], DataFrame],
    out_dir: str,
    run: StreamRun,
) -> StreamingQuery:
    """Start a streaming query that maintains hourly sightings per stop from the raw responses of active routes."""

    def process_batch(batch_df: DataFrame) -> None:
        positions = parse_positions_from_responses(batch_df, read_routes())
        STOP_SIGHTINGS.record(
            _with_hour(positions).withColumn("stop_id", normalize_stop_id()), out_dir
        )

    return run.start(responses, process_batch)


def read_stop_frequency(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each stop's total sightings, sightings per observed slot and latest sighting time across all days."""
    hourly_df = STOP_SIGHTINGS.read(spark, out_dir)
    by_stop = hourly_df.filter("stop_id IS NOT NULL").groupBy("stop_id")
    totals = by_stop.agg(
        F.sum("sightings").alias("sightings"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    frequency = F.col("sightings") / hourly_df.agg(F.sum("observed_slots")).scalar()
    return totals.select(
        "stop_id", "sightings", frequency.alias("frequency"), "last_seen_at"
    )


def start_neighborhood_service(
    positions: DataFrame, nta_index: PolygonIndex, out_dir: str, run: StreamRun
) -> StreamingQuery:
    """Start a streaming query that maintains sighting and route counts per neighbourhood and hour."""

    def process_batch(batch_df: DataFrame) -> None:
        located_df = nta_index.locate(batch_df, include_outline=True)
        NEIGHBORHOOD_SERVICE.record(located_df.filter("nta_code IS NOT NULL"), out_dir)

    buses = _with_hour(positions.filter("vehicle_id IS NOT NULL"))
    return run.start(
        buses.select("hour", "slot", "vehicle_id", "route_id", "latitude", "longitude"),
        process_batch,
    )


def read_neighborhood_service(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the sighting and route counts for each neighbourhood and UTC hour that has data."""
    return NEIGHBORHOOD_SERVICE.read(spark, out_dir)


def _with_hour(positions: DataFrame) -> DataFrame:
    return with_slot(positions).withColumn("hour", slot_hour(F.col("slot")))
