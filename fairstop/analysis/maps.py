"""Build the combined boundary table and the layers of the overlay map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.access import filter_geolocated_stops
from fairstop.functions.geometry import compute_bounding_box, make_point, with_geometry


def build_shape_table(
    boroughs: DataFrame, ntas: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Union all boundary features and parse their geometry. Features that are not valid polygons get a null shape."""
    layers = [
        boroughs.selectExpr(
            "'borough' AS layer",
            "string(feature_id) AS feature_key",
            "boroname AS name",
            "geometry",
        ),
        ntas.selectExpr("'nta'", "nta_code", "nta_name", "geometry"),
        tracts.selectExpr("'tract'", "tract_id", "NULL", "geometry"),
    ]
    parsed = with_geometry(reduce(DataFrame.union, layers))
    return parsed.withColumn(
        "geometry_type", F.expr("nullif(geometry_type, 'Point')")
    ).drop("point")


def summarize_shapes(shapes: DataFrame) -> DataFrame:
    """Replace `shape` with its polygon, hole and vertex counts and its bounding box."""
    vertices = F.expr("flatten(flatten(shape))")
    counts = {
        "piece_count": F.array_size("shape"),
        "hole_count": F.expr(
            "aggregate(shape, 0, (holes, piece) -> holes + greatest(size(piece) - 1, 0))"
        ),
        "vertex_count": F.array_size(vertices),
    }
    return shapes.withColumns({**counts, **compute_bounding_box(vertices)}).drop(
        "shape"
    )


def build_dependent_tract_layer(tracts: DataFrame) -> DataFrame:
    """Build the overlay map's base layer from transit-dependent tracts with a parseable shape."""
    parsed = with_geometry(
        tracts.filter("transit_dependent").select("tract_id", "geometry")
    )
    return parsed.filter("shape IS NOT NULL").select("tract_id", "shape")


def build_stop_marker_layer(overlay: DataFrame, stops: DataFrame) -> DataFrame:
    """Build the overlay map's marker layer: geolocated stops with their score and flag."""
    markers = overlay.join(filter_geolocated_stops(stops), "stop_id")
    return markers.select(
        "stop_id", "composite_score", "flagged", make_point().alias("point")
    )
