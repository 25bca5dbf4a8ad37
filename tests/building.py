"""Builders for small test inputs. All routes, buses, locations and responses are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairstop.sources.inputs import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2026, 3, 4, tzinfo=UTC)


class Crash(Exception):
    """Simulates a job being killed."""


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after `BASE_TIMESTAMP`."""
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def naive_timestamp_at(minutes: float) -> datetime:
    """Return `timestamp_at(minutes)` as a naive UTC datetime, the form used to compare results."""
    return timestamp_at(minutes).replace(tzinfo=None)


def table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS.get(ddl, ddl)))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from `rows`. `ddl` is either a DDL schema string or a key of `INPUT_SCHEMAS`."""
    return spark.createDataFrame(table(ddl, rows))


def write_parquet(path: Path, ddl: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(ddl, rows), path)


def write_inputs(folder: Path, **inputs) -> str:
    """Write the given inputs to `folder` and return its path. Omitted inputs are written as empty tables."""
    for name in INPUT_SCHEMAS:
        write_parquet(folder / f"{name}.parquet", name, inputs.get(name, []))
    return str(folder)


def make_position_row(
    position_id,
    minutes,
    route="A",
    bus="bus1",
    stop="MTA_1",
    lat=40.5,
    lon=-73.5,
    bearing=0.0,
) -> tuple:
    return (
        str(position_id),
        route,
        bus,
        lat,
        lon,
        "0",
        stop,
        bearing,
        timestamp_at(minutes),
    )


def make_vehicle_activity(bus="bus1", stop="MTA_1", **overrides) -> dict:
    location = {"Latitude": 40.5, "Longitude": -73.5}
    defaults = {
        "VehicleRef": bus,
        "VehicleLocation": location,
        "MonitoredCall": {"StopPointRef": stop},
    }
    return {"MonitoredVehicleJourney": defaults | overrides}


def make_response_body(*deliveries) -> str:
    delivery_objects = [{"VehicleActivity": activities} for activities in deliveries]
    return json.dumps(
        {"Siri": {"ServiceDelivery": {"VehicleMonitoringDelivery": delivery_objects}}}
    )


def make_response_row(response_id, body, minutes=0, route="A", status=200) -> tuple:
    return (
        response_id,
        route,
        timestamp_at(minutes),
        timestamp_at(minutes + 1),
        status,
        body,
    )


def make_bbox_ring(west, south, east, north) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_geojson(geometry_type: str, coordinates) -> str:
    return json.dumps({"type": geometry_type, "coordinates": coordinates})
