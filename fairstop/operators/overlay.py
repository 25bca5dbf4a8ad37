"""Compute intersection areas between two polygon layers without polygon clipping.

A polygon is the signed sum of the trapezoids under its edges: positive if the interior is below the edge,
negative if it is above. The intersection area of two polygons is therefore the signed sum, over pairs of
edges, of the area under the lower edge. This also holds for concave polygons, holes and multipolygons.
Shapes are first split into north-south strips, so each edge is only paired with the few above and below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.functions.geometry import signed_area_sql, ring_edges_sql
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import repartition_if_small, materialize_lookup
from fairstop.session import run_concurrently
from fairstop.sources.scratch import materialize

STRIPS_PER_DEGREE = 256
_ROWS_PER_DEGREE = 64
# Rounding tolerance for zero-area rings, in square degrees (about one square centimeter).
_AREA_EPSILON = 1e-14


def compute_area_shares(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    per_degree: int = STRIPS_PER_DEGREE,
) -> DataFrame:
    """Return the `share` of each left shape's planar area that overlaps each nearby right shape.

    Shapes that only touch or are close have a share of about 0. Null and zero-area shapes produce no rows.
    """
    left_strips, right_strips = run_concurrently(
        left.sparkSession,
        lambda: materialize(_split_into_strips(left, left_key, per_degree)),
        lambda: materialize_lookup(_split_into_strips(right, right_key, per_degree)),
    )
    key_columns = {name: name for name in ("strip", "row", right_key)}
    aliases = {"edges": "other_edges", "first_row": "other_first_row"}
    joined = lookup_join(
        repartition_if_small(left_strips),
        right_strips,
        ["strip", "row"],
        "inner",
        columns=key_columns | aliases,
    )
    # Two strips can match on several grid rows; deduplicate by keeping only the first shared row.
    joined = joined.filter("row = greatest(first_row, other_first_row)")
    pair_columns = [left_key, right_key, "area"]
    edge_pairs = (
        joined.selectExpr(*pair_columns, "south", "other_edges", "explode(edges) AS a")
        .selectExpr(*pair_columns, "south", "a", "explode(other_edges) AS b")
        .selectExpr(
            "*", "greatest(a.west, b.west) AS west", "least(a.east, b.east) AS east"
        )
        .filter("west < east")
    )
    height_exprs = (
        f"{e}.y1 - south + ({e}.y2 - {e}.y1) * (({x} - {e}.x1) / ({e}.x2 - {e}.x1)) AS {e}_{x}"
        for e in ("a", "b")
        for x in ("west", "east")
    )
    # The mean height of the lower edge is mean(a) - mean(max(a - b, 0)).
    mean_excess = """CASE WHEN west_gap <= 0 AND east_gap <= 0 THEN 0
                          WHEN west_gap >= 0 AND east_gap >= 0 THEN (west_gap + east_gap) / 2
                          ELSE pow(greatest(west_gap, east_gap), 2) / (2 * abs(west_gap - east_gap)) END"""
    return (
        edge_pairs.selectExpr(
            *pair_columns, "a.sign * b.sign * (east - west) AS width", *height_exprs
        )
        .selectExpr("*", "a_west - b_west AS west_gap", "a_east - b_east AS east_gap")
        .groupBy(*pair_columns)
        .agg(F.expr(f"sum(width * ((a_west + a_east) / 2 - {mean_excess})) AS shared"))
        .selectExpr(
            left_key, right_key, "greatest(0D, least(1D, shared / area)) AS share"
        )
    )


def _split_into_strips(shapes: DataFrame, key: str, per_degree: int) -> DataFrame:
    """Group each shape's signed edges by strip, replicated for every grid row the shape spans in that strip."""
    rings = f"""flatten(transform(shape, piece -> transform(piece, (ring, place) ->
                  named_struct('ring', ring, 'role', if(place = 0, 1, -1), 'clockwise', {signed_area_sql("ring")}))))"""
    edges = (
        shapes.selectExpr(key, f"explode(array({rings})) AS rings")
        .selectExpr(
            key,
            "rings",
            "aggregate(rings, 0D, (total, r) -> total + r.role * abs(r.clockwise)) AS area",
        )
        .filter(F.col("area") > _AREA_EPSILON)
        .selectExpr(key, "area", "inline(rings)")
        .selectExpr(
            key,
            "area",
            "role * signum(clockwise) AS turn",
            f"inline({ring_edges_sql('ring')})",
        )
        .filter("x1 != x2")
    )
    crossed_strips = f"sequence(floor(least(x1, x2) * {per_degree}), ceil(greatest(x1, x2) * {per_degree}) - 1)"
    clipped_edge = f"""struct(x1, y1, x2, y2, turn * signum(x2 - x1) AS sign,
                         greatest(least(x1, x2), strip / {per_degree}) AS west,
                         least(greatest(x1, x2), (strip + 1) / {per_degree}) AS east)"""
    return (
        edges.selectExpr("*", f"explode({crossed_strips}) AS strip")
        .groupBy(key, "area", "strip")
        .agg(
            F.expr(f"collect_list({clipped_edge}) AS edges"),
            F.expr("min(least(y1, y2)) AS south"),
            F.expr(f"floor(min(least(y1, y2)) * {_ROWS_PER_DEGREE}) AS first_row"),
            F.expr(f"floor(max(greatest(y1, y2)) * {_ROWS_PER_DEGREE}) AS last_row"),
        )
        .selectExpr("*", "explode(sequence(first_row, last_row)) AS row")
    )
