"""Build edges for single-linkage clustering of points without enumerating every nearby pair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.functions.geometry import METERS_PER_DEGREE, great_circle_meters
from fairstop.functions.grid import CELL_COLUMNS, Grid
from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import materialize, materialize_with_metrics

# Subdivisions per axis when splitting a box. A box with at most SLICES ** 2 points is split into individual points.
SLICES = 6


def link_nearby(
    points: DataFrame, key: str, meters: float, slices: int = SLICES
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as linking all point pairs within `meters`.

    Grid cells are small enough that all points in a cell are connected, so each point gets one edge to the cell's
    anchor (a self-loop for the anchor). One pair of points in range is enough to connect two cells. To find one,
    cells are split recursively into boxes until the sample points of two boxes are in range or the boxes are too
    far apart.
    """
    grid = Grid(meters / 2)
    gridded_points = materialize(
        grid.with_cell(points.select(key, "latitude", "longitude"))
    )
    cells = materialize(
        gridded_points.groupBy(*CELL_COLUMNS).agg(
            F.min(key).alias("anchor"), *_bounding_box_aggs()
        )
    )
    members = lookup_join(gridded_points, cells, CELL_COLUMNS, "inner").withColumn(
        "box", F.expr("array(string(anchor))")
    )
    edge_dfs = [members.selectExpr(f"{key} AS src", "anchor AS dst")]
    pairs = (
        grid.explode_cells(cells.drop(*CELL_COLUMNS), meters)
        .join(cells.selectExpr(*CELL_COLUMNS, "anchor AS other"), CELL_COLUMNS)
        .filter("anchor < other")
        .selectExpr(
            "anchor AS src",
            "other AS dst",
            "array(string(anchor)) AS a",
            "array(string(other)) AS b",
        )
    )
    while True:
        members = members.select(
            "latitude",
            "longitude",
            F.expr("box AS parent"),
            _sub_box_path(slices).alias("box"),
        )
        refined, metrics = materialize_with_metrics(
            _refine_box_pairs(pairs, members, meters), open=F.count_if(~F.col("linked"))
        )
        linked = refined.filter("linked").select("src", "dst").distinct()
        edge_dfs.append(linked)
        if not metrics["open"]:
            return reduce(DataFrame.union, edge_dfs)
        pairs = materialize(
            refined.join(linked, ["src", "dst"], "left_anti").drop("linked")
        )
        unresolved_boxes = pairs.selectExpr("explode(array(a, b)) AS box").distinct()
        members = materialize(
            lookup_join(members, unresolved_boxes, "box", "left_semi")
        )
        members = lookup_join(
            members, members.groupBy("box").agg(*_bounding_box_aggs()), "box", "inner"
        )


def _bounding_box_aggs() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("longitude").alias("min_lon"),
        F.min("latitude").alias("min_lat"),
        F.max("longitude").alias("max_lon"),
        F.max("latitude").alias("max_lat"),
    ]


def _sub_box_path(slices: int) -> Column:
    """Return the path of the sub-box that contains a point after its box is split."""
    column_sql = f"floor(least({slices - 1}, {slices} * try_divide(longitude - min_lon, max_lon - min_lon)))"
    row_sql = f"floor(least({slices - 1}, {slices} * try_divide(latitude - min_lat, max_lat - min_lat)))"
    sub_box_sql = f"if(size <= {slices * slices}, concat(longitude, ' ', latitude), concat({column_sql}, ' ', {row_sql}))"
    return F.expr(f"array_append(box, {sub_box_sql})")


def _refine_box_pairs(pairs: DataFrame, members: DataFrame, meters: float) -> DataFrame:
    """Expand each box pair into the sub-box pairs that may contain two points within `meters` of each other."""
    diagonal_sql = f"{METERS_PER_DEGREE}D * hypot(max(latitude) - min(latitude), max(longitude) - min(longitude))"
    sub_box = F.expr(
        f"struct(box, min(struct(latitude, longitude)) AS sample, {diagonal_sql} AS spread) AS part"
    )
    sub_boxes = materialize(members.groupBy("parent", "box").agg(sub_box))
    distance = great_circle_meters(
        "x.sample.latitude",
        "x.sample.longitude",
        "y.sample.latitude",
        "y.sample.longitude",
    )
    return (
        pairs.join(sub_boxes.selectExpr("parent AS a", "part AS x"), "a")
        .join(sub_boxes.selectExpr("parent AS b", "part AS y"), "b")
        .filter(distance - F.expr("x.spread + y.spread") <= meters)
        .select(
            "src",
            "dst",
            F.expr("x.box AS a"),
            F.expr("y.box AS b"),
            (distance <= meters).alias("linked"),
        )
    )
