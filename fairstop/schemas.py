"""Schema definitions for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

POINT_TYPE = "struct<lon:double,lat:double>"
# Nesting order: polygons, rings (exterior first, then holes), vertices, [longitude, latitude].
SHAPE_TYPE = "array<array<array<array<double>>>>"


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered column types, non-nullable columns and partition column."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    partition: str | None = None
    partition_type: str = "date"

    @property
    def stored_columns(self) -> dict[str, str]:
        return {
            **self.columns,
            **({self.partition: self.partition_type} if self.partition else {}),
        }

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {dtype}" for name, dtype in self.stored_columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast `df` to the declared schema. Missing columns and values that fail to cast become null."""
        input_columns = set(df.columns)
        casts = [
            f"try_cast({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self.stored_columns.items()
        ]
        return df.selectExpr(*casts)

    def differences(self, df: DataFrame) -> list[str]:
        """Return a message for each schema mismatch in `df`: a missing column, undeclared column or wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"column {name} is {actual_types.get(name, 'missing')}, expected {dtype}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        return mismatches + [
            f"column {name} is not declared"
            for name in actual_types
            if name not in self.stored_columns
        ]


ROUTES = TableSpec(
    "routes",
    {"route_id": "string", "route_name": "string", "active": "boolean"},
    required=("route_id",),
)
STOP_ROUTES = TableSpec(
    "stop_routes",
    {"stop_id": "string", "route_id": "string"},
    required=("stop_id", "route_id"),
)
STOPS = TableSpec(
    "stops",
    {
        "stop_id": "string",
        "stop_name": "string",
        "borough": "string",
        "latitude": "double",
        "longitude": "double",
        "geometry": POINT_TYPE,
    },
    required=("stop_id",),
)
VEHICLE_POSITIONS = TableSpec(
    "vehicle_positions",
    {
        "position_id": "string",
        "route_id": "string",
        "vehicle_id": "string",
        "latitude": "double",
        "longitude": "double",
        "direction_ref": "string",
        "next_stop_ref": "string",
        "bearing": "double",
        "collected_at": "timestamp",
    },
    partition="collected_date",
)
CENSUS_TRACTS = TableSpec(
    "census_tracts",
    {
        "tract_id": "string",
        "median_income": "double",
        "zero_vehicle_pct": "double",
        "housing_cost_burden_pct": "double",
        "interborough_commute_pct": "double",
        "transit_dependent": "boolean",
        "geometry": SHAPE_TYPE,
    },
)
TRACT_NTA = TableSpec(
    "tract_nta",
    {
        "tract_id": "string",
        "nta_code": "string",
        "nta_name": "string",
        "overlap_pct": "double",
    },
    required=("tract_id", "nta_code"),
)
PROXIMITY_SCORES = TableSpec(
    "proximity_scores",
    {
        "stop_id": "string",
        "subway_count": "bigint",
        "school_count": "bigint",
        "fqhc_count": "bigint",
        "library_count": "bigint",
        "park_count": "bigint",
        "social_services_count": "bigint",
        "food_access_score": "double",
        "composite_score": "double",
    },
)
MONITORING_LOG = TableSpec(
    "monitoring_log",
    {
        "checked_at": "timestamp",
        "check_type": "string",
        "route_id": "string",
        "result": "string",
        "detail": "string",
    },
)

MAP_SHAPES = TableSpec(
    "map_shapes",
    {
        "layer": "string",
        "feature_key": "string",
        "name": "string",
        "geometry_type": "string",
        "shape": SHAPE_TYPE,
    },
    required=("layer",),
)
AMENITIES = TableSpec(
    "amenities",
    {
        "amenity_id": "bigint",
        "layer": "string",
        "name": "string",
        "geometry_type": "string",
        "point": POINT_TYPE,
        "shape": SHAPE_TYPE,
    },
    required=("amenity_id", "layer"),
)
REJECTED_STOPS = TableSpec(
    "rejected_stops",
    {
        "feed_rank": "int",
        "line_no": "bigint",
        "stop_name": "string",
        "stop_lat": "string",
        "stop_lon": "string",
    },
)
REJECTED_ACTIVITIES = TableSpec(
    "rejected_activities",
    {
        "response_id": "bigint",
        "activity_index": "int",
        "route_id": "string",
        "reason": "string",
        "activity": "string",
    },
    partition="collected_date",
)
FAILED_POLLS = TableSpec(
    "failed_polls",
    {
        "response_id": "bigint",
        "route_id": "string",
        "collected_at": "timestamp",
        "outcome": "string",
    },
    partition="collected_date",
)
COLLECTED_RESPONSES = TableSpec(
    "collected_responses",
    {"response_id": "bigint", "collected_at": "timestamp"},
    partition="collected_date",
)
IMPORTED_FILES = TableSpec(
    "imported_files",
    {
        "file_path": "string",
        "file_size": "bigint",
        "file_modification_time": "timestamp",
    },
)
UNREADABLE_RECORDS = TableSpec(
    "unreadable_records", {"file": "string", "reason": "string", "record": "string"}
)
DAILY_STOP_SERVICE = TableSpec(
    "daily_stop_service",
    {
        "stop_id": "string",
        "service_date": "date",
        "sightings": "bigint",
        "slots_served": "bigint",
        "route_count": "bigint",
    },
    partition="service_date",
)
FLEET_SKETCHES = TableSpec(
    "fleet_sketches",
    {"route_id": "string", "service_date": "date", "sketch": "binary"},
    partition="service_date",
)
STOP_CLUSTERS = TableSpec(
    "stop_clusters",
    {"stop_id": "string", "cluster_id": "bigint", "method": "string"},
    required=("stop_id", "cluster_id"),
)
CLUSTERING_QUALITY = TableSpec(
    "clustering_quality",
    {
        "method": "string",
        "cluster_count": "bigint",
        "modularity": "double",
        "coverage": "double",
        "is_primary": "boolean",
    },
)
RECOMMENDATIONS = TableSpec(
    "recommendations",
    {
        "category": "bigint",
        "subject_id": "string",
        "score": "double",
        "recommendation": "string",
    },
    required=("category", "subject_id"),
)
