"""WGS84 points and polygons as plain Spark structs and arrays (see `schemas.POINT_TYPE` and `schemas.SHAPE_TYPE`)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.functions.values import evaluate_once
from fairstop.schemas import SHAPE_TYPE

EARTH_RADIUS_METERS = 6_371_008.8
METERS_PER_DEGREE = math.radians(EARTH_RADIUS_METERS)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_coordinate(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> Column:
    """Return true if both coordinates are non-null and in range, otherwise false."""
    return F.expr(f"coalesce(abs({lat_col}) <= 90 AND abs({lon_col}) <= 180, false)")


def has_gps_fix() -> Column:
    """Return true if the coordinates are valid and not (0, 0), which receivers report when they have no fix."""
    return is_valid_coordinate() & F.expr("latitude != 0 OR longitude != 0")


def make_point(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Build a point struct from the coordinate columns, or null if the coordinates are invalid."""
    return F.when(
        is_valid_coordinate(lat_col, lon_col),
        F.expr(f"named_struct('lon', {lon_col}, 'lat', {lat_col})"),
    )


def great_circle_meters(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance in meters between two points, given their coordinate column names."""
    return F.expr(
        f"""2 * {EARTH_RADIUS_METERS}D * asin(sqrt(
                pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
                + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))"""
    )


def with_geometry(df: DataFrame, geojson_col: str = "geometry") -> DataFrame:
    """Parse a GeoJSON geometry column, replacing it with `geometry_type` and either `point` or `shape`.

    A Polygon becomes a single-part shape. All three columns are null if the geometry is truncated, empty, of
    an unsupported type, or has any position that is not a valid WGS84 coordinate pair.
    """
    # Spark's parser ignores text after a value, so wrap the geometry in an envelope to detect trailing content.
    envelope = F.concat(F.lit('{"geometry":'), geojson_col, F.lit(',"closed":true}'))
    document = F.from_json(
        envelope,
        "geometry struct<type: string, coordinates: string>, closed boolean",
        _STRICT_JSON_OPTIONS,
    )
    missing_levels = "CASE _json.geometry.type WHEN 'MultiPolygon' THEN 0 WHEN 'Polygon' THEN 1 WHEN 'Point' THEN 3 END"
    nested_coords = F.expr(
        f"repeat('[', {missing_levels}) || _json.geometry.coordinates || repeat(']', {missing_levels})"
    )
    validated_type = F.expr(
        """CASE WHEN _json.closed AND array_size(flatten(flatten(_nested))) > 0
                 AND forall(flatten(flatten(_nested)), v -> abs(get(v, 0)) <= 180 AND abs(get(v, 1)) <= 90)
                THEN _json.geometry.type END"""
    )
    parsed = evaluate_once(
        evaluate_once(df, "_json", document),
        "_nested",
        F.from_json(nested_coords, SHAPE_TYPE),
    )
    geometry_cols = {
        "point": F.expr(
            """CASE WHEN geometry_type = 'Point'
                    THEN named_struct('lon', _nested[0][0][0][0], 'lat', _nested[0][0][0][1]) END"""
        ),
        "shape": F.expr("CASE WHEN geometry_type != 'Point' THEN _nested END"),
    }
    return (
        evaluate_once(parsed, "geometry_type", validated_type)
        .withColumns(geometry_cols)
        .drop(geojson_col, "_json", "_nested")
    )


def extract_vertices() -> Column:
    """Return all [longitude, latitude] vertices of a row's `shape` or `point`, including ring-closing vertices."""
    return F.expr(
        "if(point IS NULL, flatten(flatten(shape)), array(array(point.lon, point.lat)))"
    )


def compute_bounding_box(vertices: Column) -> dict[str, Column]:
    """Return the bounding box of an array of [longitude, latitude] vertices, keyed by output column name."""
    longitudes = F.transform(vertices, lambda vertex: vertex[0])
    latitudes = F.transform(vertices, lambda vertex: vertex[1])
    return {
        "min_lon": F.array_min(longitudes),
        "min_lat": F.array_min(latitudes),
        "max_lon": F.array_max(longitudes),
        "max_lat": F.array_max(latitudes),
    }


def simplify_shape_outside_box(west: str, south: str, east: str, north: str) -> Column:
    """Simplify a row's `shape` outside the bounding box given by the named columns, preserving it inside.

    Each run of consecutive vertices outside one side is reduced to its endpoints. The new edge is also outside that
    side, so point-in-polygon results within the box are unchanged. A ring entirely outside one side becomes empty.
    """
    rings = "piece"
    for is_outside in (
        f"[1] < {south}",
        f"[1] > {north}",
        f"[0] < {west}",
        f"[0] > {east}",
    ):
        is_redundant = f"v{is_outside} AND ring[pmod(i - 1, size(ring))]{is_outside} AND ring[(i + 1) % size(ring)]{is_outside}"
        rings = (
            f"transform({rings}, ring -> filter(ring, (v, i) -> NOT ({is_redundant})))"
        )
    return F.expr(f"transform(shape, piece -> {rings})")


def ring_edges_sql(ring: str) -> str:
    """Return SQL for a ring's (x1, y1, x2, y2) edges. The last vertex connects to the first, closing open rings."""
    return f"""transform({ring}, (v, i) -> named_struct(
                 'x1', v[0], 'y1', v[1],
                 'x2', {ring}[(i + 1) % size({ring})][0], 'y2', {ring}[(i + 1) % size({ring})][1]))"""


def signed_area_sql(ring: str) -> str:
    """Return SQL for a ring's signed planar area: positive if clockwise, negative if counterclockwise."""
    height_sum = f"(e.y1 - {ring}[0][1]) + (e.y2 - {ring}[0][1])"
    return f"aggregate({ring_edges_sql(ring)}, 0D, (total, e) -> total + (e.x2 - e.x1) * ({height_sum}) / 2)"
