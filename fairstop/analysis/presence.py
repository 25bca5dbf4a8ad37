"""Aggregate vehicle positions by tract, borough and map grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.timetable import with_borough
from fairstop.functions.geometry import has_gps_fix
from fairstop.functions.slots import to_slot
from fairstop.operators.containment import PolygonIndex

HEATMAP_CELLS_PER_DEGREE = 256
_HEADINGS = {
    "northbound": "bearing >= 0 AND bearing < 45 OR bearing >= 315 AND bearing <= 360",
    "eastbound": "bearing >= 45 AND bearing < 135",
    "southbound": "bearing >= 135 AND bearing < 225",
    "westbound": "bearing >= 225 AND bearing < 315",
}


def compute_tract_presence(
    positions: DataFrame, tracts: DataFrame, tract_index: PolygonIndex
) -> DataFrame:
    """Count positions, vehicles, routes and served slots for each tract in `tracts`."""
    points = positions.select(
        "position_id",
        "route_id",
        "vehicle_id",
        "latitude",
        "longitude",
        to_slot().alias("slot"),
    )
    counts = (
        tract_index.locate(points, include_outline=True)
        .groupBy("tract_id")
        .agg(
            F.count("*").alias("position_count"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            F.count_distinct("route_id").alias("route_count"),
            F.count_distinct("slot").alias("slots_served"),
        )
    )
    return tracts.select("tract_id").join(counts, "tract_id", "left").fillna(0)


def route_borough_shares(
    positions: DataFrame, borough_index: PolygonIndex
) -> DataFrame:
    """Compute each route's share of positions per borough. `borough` is null for positions outside all boroughs."""
    points = positions.filter(has_gps_fix()).select(
        "position_id", "route_id", "latitude", "longitude"
    )
    points_with_borough = with_borough(points, borough_index)
    counts = points_with_borough.groupBy("route_id", "borough").agg(
        F.count("*").alias("position_count")
    )
    totals = counts.groupBy("route_id").agg(F.sum("position_count").alias("total"))
    return counts.join(totals, "route_id").selectExpr(
        "* EXCEPT (total)", "position_count / total AS share"
    )


def build_heatmap_grid(
    positions: DataFrame, cells_per_degree: int = HEATMAP_CELLS_PER_DEGREE
) -> DataFrame:
    """Count positions, routes and compass headings per grid cell."""
    gps_fixes = positions.filter(has_gps_fix()).selectExpr(
        "position_id",
        "route_id",
        "bearing",
        f"floor(longitude * {cells_per_degree}) AS cell_x",
        f"floor(latitude * {cells_per_degree}) AS cell_y",
    )
    return (
        gps_fixes.distinct()
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count("*").alias("position_count"),
            F.count_distinct("route_id").alias("route_count"),
            *(
                F.expr(f"count_if({condition}) AS {heading}")
                for heading, condition in _HEADINGS.items()
            ),
        )
    )
