"""Normalize the essential-service datasets to a common schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.functions.geometry import make_point, with_geometry
from fairstop.functions.values import parse_finite_number, with_parsed_json
from fairstop.operators.containment import PolygonIndex
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import materialize

# Maps each source dataset to its output layer and the attribute that holds the site name.
SOURCE_LAYERS = {
    "subway": ("subway", "station_name"),
    "school": ("school", "school_name"),
    "health": ("fqhc", "facility_name"),
    "library": ("library", "name"),
    "park": ("park", "name"),
    "social_services": ("social_services", "name"),
}
LAYERS = tuple(layer for layer, _ in SOURCE_LAYERS.values())


def build_amenity_table(records: DataFrame) -> DataFrame:
    """Return one row per eligible amenity, with its layer, name and location."""
    return filter_eligible_amenities(
        with_location(
            records.filter(F.col("layer").isin(*SOURCE_LAYERS)).drop("updated_on")
        )
    )


def filter_eligible_amenities(located_records: DataFrame) -> DataFrame:
    """Select eligible amenities from the output of `with_location`. Health facilities must be under Section 330."""
    when_clauses = " ".join(
        f"WHEN '{source}' THEN struct('{layer}' AS layer, try_variant_get(details, '$.{name_key}', 'string') AS name)"
        for source, (layer, name_key) in SOURCE_LAYERS.items()
    )
    return (
        located_records.filter(
            F.col("layer").isin(*SOURCE_LAYERS) & F.isnotnull("geometry_type")
        )
        .filter(
            "layer != 'health' OR to_json(try_variant_get(details, '$.section_330')) = 'true'"
        )
        .withColumn("described", F.expr(f"CASE layer {when_clauses} END"))
        .select("amenity_id", "described.*", "geometry_type", "point", "shape")
    )


def audit_layers(
    records: DataFrame, nta_index: PolygonIndex, recent_from: date
) -> DataFrame:
    """Count total records, point records, recent records and neighbourhoods covered per source dataset."""
    located_records = materialize(
        with_location(records).selectExpr(
            "layer", "updated_on", "point.lat AS latitude", "point.lon AS longitude"
        )
    )
    counts = located_records.groupBy("layer").agg(
        F.count("*").alias("record_count"),
        F.count("latitude").alias("point_records"),
        F.count_if(F.col("updated_on") >= recent_from).alias("recent_records"),
    )
    sites = located_records.filter("latitude IS NOT NULL").drop("updated_on").distinct()
    matches_by_layer = nta_index.matches(sites, include_outline=True).groupBy("layer")
    return counts.join(
        matches_by_layer.agg(F.count_distinct("nta_code").alias("covered_ntas")),
        "layer",
        "left",
    ).fillna(0)


def with_location(records: DataFrame) -> DataFrame:
    """Deduplicate records and add parsed `details` and geometry. Library coordinates come from the attributes."""
    parsed = with_parsed_json(
        with_geometry(repartition_if_small(records.distinct())),
        "details",
        F.col("attributes"),
    )
    coordinate_columns = {
        axis: parse_finite_number(F.try_variant_get("details", f"$.{axis}", "string"))
        for axis in ("latitude", "longitude")
    }
    is_library = F.col("layer") == "library"
    return parsed.withColumns(coordinate_columns).withColumns(
        {
            "point": F.when(is_library, make_point()).otherwise(F.col("point")),
            "shape": F.when(~is_library, F.col("shape")),
            "geometry_type": F.when(~is_library, F.col("geometry_type")).when(
                make_point().isNotNull(), "Point"
            ),
        }
    )
