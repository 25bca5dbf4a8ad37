"""Transform landed API responses into a clean history of vehicle positions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.functions.slots import to_slot, slot_start, utc_date
from fairstop.functions.values import normalize_stop_id
from fairstop.operators.joins import lookup_join
from fairstop.schemas import VEHICLE_POSITIONS
from fairstop.sources.siri import parse_activities, parse_responses

LINEAGE_COLUMNS = ["response_id", "activity_index"]


def active_routes(routes: DataFrame) -> DataFrame:
    """Return the distinct IDs of routes with at least one active row."""
    return routes.filter("active").select("route_id").distinct()


def filter_active_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep the rows of `df` whose route is active in the routes table."""
    return lookup_join(df, active_routes(routes), "route_id", "left_semi")


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response with its `outcome` and its number of vehicle activities, valid or not."""
    parsed = parse_responses(responses).withColumn(
        "activity_count", F.expr("coalesce(array_size(activities), 0)")
    )
    return parsed.drop("activities")


def extract_valid_positions(activities: DataFrame) -> DataFrame:
    """Convert valid parsed activities to position records.

    `position_id` concatenates the poll time, response ID and activity index, so replays produce the
    same IDs and every stored row can be traced to its response.
    """
    position_id = F.concat_ws(":", F.unix_micros("collected_at"), *LINEAGE_COLUMNS)
    valid_activities = activities.filter(
        "activity_index IS NOT NULL AND reason IS NULL"
    )
    return valid_activities.withColumn("position_id", position_id).select(
        *LINEAGE_COLUMNS, *VEHICLE_POSITIONS.columns
    )


def has_collector_id() -> Column:
    """Check whether `position_id` has the prefix generated by `extract_valid_positions`.

    Rows without this prefix cannot duplicate a generated position.
    """
    return F.col("position_id").startswith(
        F.concat_ws(":", F.unix_micros("collected_at"))
    )


def with_lineage(positions: DataFrame) -> DataFrame:
    """Prepend the `response_id` and `activity_index` parsed from `position_id`. Both are null for imported rows."""
    return positions.selectExpr(
        "try_cast(split_part(position_id, ':', 2) AS bigint) AS response_id",
        "try_cast(split_part(position_id, ':', 3) AS int) AS activity_index",
        *VEHICLE_POSITIONS.columns,
    )


def parse_positions_from_responses(
    responses: DataFrame, routes: DataFrame
) -> DataFrame:
    """Parse positions from the successful responses of active routes."""
    return extract_valid_positions(
        parse_activities(filter_active_routes(responses, routes))
    )


def with_collected_date(df: DataFrame) -> DataFrame:
    """Add the UTC date partition column used by positions and their derived tables."""
    return df.withColumn("collected_date", utc_date())


def filter_by_dates(positions: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep positions collected on the given UTC days, using predicates that allow partition pruning or file skipping."""
    if "collected_date" in positions.columns:
        return positions.filter(F.col("collected_date").isin(list(days)))
    if not days:
        return positions.limit(0)
    first, last = (datetime.combine(day, time(), UTC) for day in (min(days), max(days)))
    return positions.filter(
        F.col("collected_at").between(first, last + timedelta(days=1))
        & utc_date().isin(list(days))
    )


def filter_by_date_range(
    positions: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep positions from `start_date` through `end_date` (UTC, inclusive).

    Either bound may be None. The predicates are pushed down to the scan.
    """
    is_partitioned = "collected_date" in positions.columns
    time_col = F.col("collected_date" if is_partitioned else "collected_at")

    def start_of(day: date) -> date | datetime:
        return day if is_partitioned else datetime.combine(day, time(), UTC)

    if start_date:
        positions = positions.filter(time_col >= start_of(start_date))
    return (
        positions.filter(time_col < start_of(end_date + timedelta(days=1)))
        if end_date
        else positions
    )


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Keep the earliest row per route, vehicle and slot. Rows without a vehicle are deduplicated by `position_id`."""
    columns = list(VEHICLE_POSITIONS.columns)
    fallback_key = F.expr("if(vehicle_id IS NULL, position_id, NULL)")
    earliest_row = F.min_by(F.struct(*columns), F.struct("collected_at", "position_id"))
    return (
        positions.groupBy("route_id", "vehicle_id", to_slot(), fallback_key)
        .agg(earliest_row.alias("row"))
        .select("row.*")
    )


def find_new_sightings(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the earliest candidate for each (route, vehicle, slot) key that is not already in `history`."""
    key_cols = ["route_id", "vehicle_id", "slot"]
    earliest_row = F.min_by(
        F.struct(*candidates.columns), F.struct("collected_at", *LINEAGE_COLUMNS)
    )
    incoming = candidates.filter("vehicle_id IS NOT NULL").withColumn("slot", to_slot())
    existing_keys = history.withColumn("slot", to_slot()).select(key_cols).distinct()
    return (
        incoming.groupBy(key_cols)
        .agg(earliest_row.alias("row"))
        .join(existing_keys, key_cols, "left_anti")
        .select("row.*")
    )


def ingest_counts(positions: DataFrame) -> DataFrame:
    """Count rows, distinct positions and distinct vehicles per route and slot.

    Rows that share a `position_id` are duplicates with the same vehicle, so per-vehicle distinct counts can be summed.
    """
    vehicle_stats = positions.groupBy(
        "route_id", slot_start(to_slot()).alias("slot_start"), "vehicle_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("position_id").alias("position_count"),
        F.min("collected_at").alias("first_at"),
        F.max("collected_at").alias("last_at"),
    )
    return vehicle_stats.groupBy("route_id", "slot_start").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("position_count").alias("position_count"),
        F.count("vehicle_id").alias("vehicle_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def enrich_positions(
    positions: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Left join each distinct position to its route and next stop, keeping unmatched positions."""
    route_lookup = routes.groupBy("route_id").agg(
        F.expr("if(bool_or(active), 'active', 'inactive') AS route_status"),
        F.min("route_name").alias("route_name"),
    )
    stop_lookup = stops.selectExpr("stop_id", "true AS stop_known", "stop_name")
    distinct_positions = positions.select(
        "position_id", "route_id", normalize_stop_id().alias("stop_id")
    ).distinct()
    return lookup_join(
        lookup_join(distinct_positions, route_lookup, "route_id"),
        stop_lookup,
        "stop_id",
    ).selectExpr(
        "position_id",
        "route_id",
        "coalesce(route_status, 'unknown') AS route_status",
        "route_name",
        "stop_id",
        "coalesce(stop_known, false) AS stop_known",
        "stop_name",
    )
