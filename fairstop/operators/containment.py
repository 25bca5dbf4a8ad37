"""Point-in-polygon as an equi-join on grid cells.

Polygons are split into cells once. An interior cell needs no edge tests; a boundary cell stores only the
edges that intersect it. The cost per point therefore does not depend on the polygon's overall complexity.

The test uses ray casting, counting the edges crossed by an eastward ray. Edges east of the cell are not stored.
Instead the cell stores the parity of those that cross its bottom latitude. Between that latitude and the point,
the parity changes only where the boundary leaves the stored edges, that is, at their endpoints east of the cell.
Those endpoints are stored as *walls*: synthetic vertical edges, far to the east, tested like any other edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstop.functions.geometry import is_valid_coordinate
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import fits_broadcast, materialize_lookup
from fairstop.sources.scratch import materialize

# About 200 m per cell. A power of two keeps cell borders exact in floating point.
CELLS_PER_DEGREE = 512

_CELL_KEY = ["_cell_y", "_cell_x"]
_OUT_OF_RANGE_DEGREES = "1000D"


@dataclass(frozen=True)
class PolygonIndex:
    """A grid index over a polygon layer. Edges are straight in lon/lat space; ring orientation does not matter."""

    cells: DataFrame
    key: str
    per_degree: int

    @classmethod
    def build(
        cls, shapes: DataFrame, key: str, per_degree: int = CELLS_PER_DEGREE
    ) -> PolygonIndex:
        """Index the `shape` of every row by its unique `key`. Null shapes contain no points."""
        partition_cols = [key, "piece", "_cell_y"]
        boundary_cells = (
            _edges_by_cell(shapes, key, per_degree)
            .repartition(*partition_cols)
            .transform(_with_vertical_edges, per_degree)
            .groupBy(*partition_cols, "_cell_x")
            .agg(
                F.expr("collect_list(edge) AS edges"),
                F.count_if("crosses_floor").alias("flips"),
            )
        )
        east_to_west = Window.partitionBy(*partition_cols).orderBy(F.desc("_cell_x"))
        crossings_df = boundary_cells.withColumns(
            {
                "crossed": F.sum("flips").over(east_to_west),
                "next_x": F.lead("_cell_x").over(east_to_west),
            }
        )
        filled_df = crossings_df.selectExpr(
            "*",
            "explode(sequence(if(crossed % 2 = 1, next_x + 1, _cell_x), _cell_x)) AS x",
        )
        cells = filled_df.selectExpr(
            "int(_cell_y) AS _cell_y",
            "int(x) AS _cell_x",
            key,
            "if(x = _cell_x, crossed - flips, crossed) % 2 = 1 AS _parity",
            "if(x = _cell_x, edges, array()) AS _edges",
        )
        return cls(materialize_lookup(cells), key, per_degree)

    def matches(self, points: DataFrame, *, include_outline: bool) -> DataFrame:
        """Join each of the distinct `points` to every polygon part that contains its `latitude` and `longitude`."""
        return self._join(points, include_outline, "inner")

    def locate(self, points: DataFrame, *, include_outline: bool) -> DataFrame:
        """Return the distinct rows of `points`, each with the smallest key of any containing polygon, or null."""
        return (
            self._join(points, include_outline, "left")
            .groupBy(*points.columns)
            .agg(F.min(self.key).alias(self.key))
        )

    def _join(self, points: DataFrame, include_outline: bool, how: str) -> DataFrame:
        if not fits_broadcast(self.cells):
            # Salting cannot separate identical rows, so deduplicate the points before the shuffle join.
            points = materialize(points.distinct())
        axes = zip(_CELL_KEY, ("latitude", "longitude"))
        cell_cols = {
            name: F.when(
                is_valid_coordinate(), F.expr(f"int(floor({axis} * {self.per_degree}))")
            )
            for name, axis in axes
        }
        is_contained = _contains_point(include_outline)
        joined_df = lookup_join(
            points.withColumns(cell_cols),
            self.cells,
            _CELL_KEY,
            how,
            condition=is_contained,
        )
        return joined_df.select(*points.columns, self.key)


def _contains_point(include_outline: bool) -> Column:
    """Test containment by flipping parity at each ray crossing. On an edge, null propagates to `include_outline`."""
    cross_product = (
        "(e.x2 - e.x1) * (latitude - e.y1) - (e.y2 - e.y1) * (longitude - e.x1)"
    )
    merge_expr = f"""CASE WHEN latitude < e.y1 OR latitude > e.y2 THEN inside
                    WHEN {cross_product} > 0 THEN inside != (latitude < e.y2)
                    WHEN longitude > greatest(e.x1, e.x2) OR longitude < least(e.x1, e.x2) OR {cross_product} < 0 THEN inside
               END"""
    return F.expr(
        f"coalesce(aggregate(_edges, _parity, (inside, e) -> {merge_expr}), {include_outline})"
    )


def _edges_by_cell(shapes: DataFrame, key: str, per_degree: int) -> DataFrame:
    """Return one row per edge and intersected cell. `crosses_floor` is set only in its westernmost cell per grid row.

    Edges are oriented northward, so two polygons sharing an edge do the same arithmetic and never both miss a point.
    """
    edges = (
        shapes.selectExpr(key, "posexplode(shape) AS (piece, rings)")
        .selectExpr(key, "piece", "explode(rings) AS ring")
        .selectExpr(key, "piece", "ring", "posexplode(ring) AS (place, a)")
        .selectExpr(key, "piece", "a", "ring[(place + 1) % size(ring)] AS b")
        .selectExpr(
            key,
            "piece",
            "if(a[1] <= b[1], a[0], b[0]) AS x1",
            "least(a[1], b[1]) AS y1",
            "if(a[1] <= b[1], b[0], a[0]) AS x2",
            "greatest(a[1], b[1]) AS y2",
        )
        .filter("x1 != x2 OR y1 != y2")
    )

    def interpolate_x(y: str, x_if_horizontal: str) -> str:
        return f"if(y1 = y2, {x_if_horizontal}, x1 + (x2 - x1) * try_divide({y} - y1, y2 - y1))"

    entry_x = interpolate_x(f"greatest(y1, _cell_y / {per_degree})", "x1")
    exit_x = interpolate_x(f"least(y2, (_cell_y + 1) / {per_degree})", "x2")
    return (
        edges.selectExpr(
            "*",
            f"explode(sequence(floor(y1 * {per_degree}), floor(y2 * {per_degree}))) AS _cell_y",
        )
        .selectExpr(
            "*",
            f"floor((least({entry_x}, {exit_x}) - 1e-9) * {per_degree}) AS west",
            f"floor((greatest({entry_x}, {exit_x}) + 1e-9) * {per_degree}) AS east",
        )
        .selectExpr("*", "explode(sequence(west, east)) AS _cell_x")
        .selectExpr(
            "*",
            f"_cell_x = west AND y1 * {per_degree} <= _cell_y AND y2 * {per_degree} > _cell_y AS crosses_floor",
        )
    )


def _with_vertical_edges(edges: DataFrame, per_degree: int) -> DataFrame:
    """Emit each row's `edge`, plus a synthetic vertical edge if it ends east of the cell within the same grid row."""
    wall_y1, wall_y2 = (
        f"""if(x{endpoint} * {per_degree} >= _cell_x + 1 AND ceil(y{endpoint} * {per_degree}) = _cell_y + 1, y{endpoint}, {_OUT_OF_RANGE_DEGREES})"""
        for endpoint in (1, 2)
    )
    wall = f"struct({_OUT_OF_RANGE_DEGREES} AS x1, low AS y1, {_OUT_OF_RANGE_DEGREES} AS x2, high AS y2)"
    return (
        edges.selectExpr(
            "*",
            f"least({wall_y1}, {wall_y2}) AS low",
            f"greatest({wall_y1}, {wall_y2}) AS high",
        )
        .selectExpr(
            "*", f"posexplode(array(struct(x1, y1, x2, y2), {wall})) AS (is_wall, edge)"
        )
        .filter("is_wall = 0 OR low < high")
        .withColumn("crosses_floor", F.expr("crosses_floor AND is_wall = 0"))
    )
