"""Distance joins from points to places, implemented as equi-joins on grid cells.

Points have `latitude` and `longitude`. A place has a `point` or a `shape`. The distance to a point is the
great-circle distance. The distance to a shape is 0 inside it and otherwise the distance to its nearest edge,
measured in a local planar projection at the point's latitude.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.functions.geometry import (
    METERS_PER_DEGREE,
    compute_bounding_box,
    great_circle_meters,
    simplify_shape_outside_box,
    extract_vertices,
)
from fairstop.functions.grid import CELL_COLUMNS, Grid
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import repartition_if_small, materialize_lookup
from fairstop.schemas import POINT_TYPE, SHAPE_TYPE
from fairstop.sources.scratch import materialize


@dataclass(frozen=True)
class PlaceIndex:
    """Spatial index that replicates each place to every grid cell within `meters` of it.

    A point lies in exactly one cell, so each point-place pair occurs once and needs no deduplication. A cell
    stores only the nearby edges of a shape, so the cost per point does not grow with the size of the shape.
    """

    cells: DataFrame
    labels: list[str]
    grid: Grid
    meters: float

    @classmethod
    def build(cls, places: DataFrame, meters: float) -> PlaceIndex:
        """Index `places`. Columns other than `point` and `shape` are passed through to the output of `pairs`."""
        grid = Grid(max(2 * meters, 1.0))
        places_with_bbox = _with_geometry_columns(places).withColumns(
            {
                **compute_bounding_box(extract_vertices()),
                "_shape_hash": F.xxhash64("shape"),
            }
        )
        bounds = dict(
            zip(
                ("_west", "_south", "_east", "_north"),
                map(F.expr, grid.surroundings(meters)),
            )
        )
        exploded = grid.explode_cells(places_with_bbox, meters).withColumns(bounds)
        cells = materialize_lookup(
            exploded.withColumn("shape", simplify_shape_outside_box(*bounds)).drop(
                *bounds
            )
        )
        return cls(cells, places.drop("point", "shape").columns, grid, meters)

    def near_a_point(self, points: DataFrame) -> DataFrame:
        """Filter the distinct `points` to those in range of any place's `point`, without enumerating pairs."""
        in_range = _distance_to_point() <= self.meters
        gridded_points = self.grid.with_cell(repartition_if_small(points))
        return lookup_join(
            gridded_points,
            self.cells,
            CELL_COLUMNS,
            "left_semi",
            in_range,
            fans_out=True,
        ).select(*points.columns)

    def pairs(self, points: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return each point-place pair that is in range and matches on the `on` columns, with its distance in `meters`.

        Shape edges are exploded into rows and partially aggregated before the shuffle, which keeps all
        arithmetic in whole-stage codegen. Neither the points nor the places may contain duplicate rows.
        """
        radius_degrees = f"{self.meters / METERS_PER_DEGREE + 1e-9}D"
        bbox_in_range = F.expr(
            f"""greatest(min_lat - latitude, latitude - max_lat) <= {radius_degrees}
                AND (point IS NOT NULL OR greatest(min_lon - longitude, longitude - max_lon) * _shrink <= {radius_degrees})"""
        )
        gridded_points = self.grid.with_cell(repartition_if_small(points)).withColumn(
            "_shrink", F.expr("cos(radians(latitude))")
        )
        candidates = lookup_join(
            gridded_points,
            self.cells,
            [*CELL_COLUMNS, *on],
            "inner",
            bbox_in_range,
            fans_out=True,
        )
        pair_columns = [
            *points.columns,
            *(name for name in self.labels if name not in on),
        ]
        point_pairs = candidates.filter("point IS NOT NULL").select(
            *pair_columns, _distance_to_point().alias("meters")
        )
        # Ray casting: each crossing XORs in its polygon's hash, so the result is nonzero only if a polygon contains the point.
        shape_distance = F.expr(
            "if(bit_xor(if(_crossed, xxhash64(_piece), 0)) != 0, 0D, min(_meters)) AS meters"
        )
        shape_pairs = (
            _measure_edges(candidates)
            .groupBy(*pair_columns, "_shape_hash")
            .agg(shape_distance)
            .drop("_shape_hash")
        )
        return point_pairs.union(shape_pairs).filter(F.col("meters") <= self.meters)


def nearest_within(
    points: DataFrame,
    places: DataFrame,
    key: str,
    meters: float,
    on: Sequence[str] = (),
    first_meters: float = 700.0,
) -> DataFrame:
    """Add the nearest place's `key` and `meters` to each of the distinct `points`, or null if none is within `meters`.

    Ties are broken by lowest key. The search radius starts at `first_meters` and expands only for unmatched
    points, so a point in a dense area is never joined to every place in the full radius.
    """
    unique_places = materialize(
        _with_geometry_columns(places)
        .groupBy(*on, "point", "shape")
        .agg(F.min(key).alias(key))
    )
    columns = points.columns
    unmatched = points
    matched_dfs = []
    radius = min(first_meters, meters)
    while True:
        pairs = PlaceIndex.build(repartition_if_small(unique_places), radius).pairs(
            unmatched, on
        )
        candidates = pairs.select(*columns, F.struct("meters", key).alias("best"))
        candidates = candidates.unionByName(unmatched, allowMissingColumns=True)
        nearest = candidates.groupBy(*columns).agg(F.min("best").alias("best"))
        if radius >= meters:
            return reduce(DataFrame.union, matched_dfs, nearest).select(
                *columns, f"best.{key}", "best.meters"
            )
        nearest = materialize(nearest)
        matched_dfs.append(nearest.filter("best IS NOT NULL"))
        unmatched = nearest.filter("best IS NULL").drop("best")
        radius = min(4 * radius, meters)


def _distance_to_point() -> Column:
    return great_circle_meters("latitude", "longitude", "point.lat", "point.lon")


def _with_geometry_columns(places: DataFrame) -> DataFrame:
    column_types = {"point": POINT_TYPE, "shape": SHAPE_TYPE}
    return places.withColumns(
        {
            name: F.lit(None).cast(column_types[name])
            for name in column_types
            if name not in places.columns
        }
    )


def _measure_edges(candidates: DataFrame) -> DataFrame:
    """Return one row per shape edge, with its distance in `_meters` and whether an eastward ray `_crossed` it."""
    projected_edges = (
        candidates.filter("shape IS NOT NULL")
        .selectExpr("*", "posexplode(shape) AS (_piece, _rings)")
        .selectExpr("*", "explode(_rings) AS _ring")
        .selectExpr("*", "posexplode(_ring) AS (_place, _a)")
        .selectExpr("*", "_ring[(_place + 1) % size(_ring)] AS _b")
        .selectExpr(
            "*",
            "(_a[0] - longitude) * _shrink AS x1",
            "_a[1] - latitude AS y1",
            "(_b[0] - longitude) * _shrink AS x2",
            "_b[1] - latitude AS y2",
        )
    )
    squared_distance = """CASE WHEN x1 * (x2 - x1) + y1 * (y2 - y1) >= 0 THEN x1 * x1 + y1 * y1
                      WHEN x2 * (x2 - x1) + y2 * (y2 - y1) <= 0 THEN x2 * x2 + y2 * y2
                      ELSE pow(x1 * y2 - y1 * x2, 2) / (pow(x2 - x1, 2) + pow(y2 - y1, 2)) END"""
    return projected_edges.selectExpr(
        "*",
        f"{METERS_PER_DEGREE}D * sqrt({squared_distance}) AS _meters",
        "(y1 > 0) != (y2 > 0) AND (x1 * y2 > y1 * x2) = (y2 > y1) AS _crossed",
    )
