"""Schemas and readers for a study's raw inputs, each stored as `<name>.parquet` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    "gtfs_routes": "route_id string, feed_rank int, agency_id string, route_long_name string",
    "gtfs_trips": "trip_id string, feed_rank int, route_id string, service_id string, direction_id string",
    "gtfs_stop_times": (
        "trip_id string, feed_rank int, stop_id string, departure_time string, "
        "arrival_time string, stop_sequence string"
    ),
    "gtfs_stops": "stop_id string, feed_rank int, line_no bigint, stop_name string, stop_lat string, stop_lon string",
    "stored_routes": "route_id string, route_name string, active boolean",
    "vehicle_positions": (
        "position_id string, route_id string, vehicle_id string, latitude double, longitude double, "
        "direction_ref string, next_stop_ref string, bearing double, collected_at timestamp"
    ),
    "vehicle_responses": (
        "response_id bigint, route_id string, collected_at timestamp, landed_at timestamp, status int, body string"
    ),
    "borough_shapes": "feature_id bigint, boroname string, geometry string",
    "nta_shapes": "nta_code string, nta_name string, geometry string",
    "acs_tracts": (
        "tract_id string, median_income bigint, households bigint, zero_vehicle_households bigint, "
        "renter_households bigint, burdened_households bigint, workers bigint, outbound_workers bigint, "
        "geometry string"
    ),
    "food_atlas": "tract_id string, population bigint, food_access_score double",
    "amenity_records": "amenity_id bigint, layer string, attributes string, geometry string, updated_on date",
    "street_nodes": "node_id bigint, latitude double, longitude double",
    "street_segments": "segment_id bigint, from_node bigint, to_node bigint, kind string, meters int",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files for the input `name` as they arrive in `folder`."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
