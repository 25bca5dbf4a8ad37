"""Essential services within walking distance of stops."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.amenities import LAYERS
from fairstop.analysis.timetable import served_stops
from fairstop.functions.geometry import is_valid_coordinate
from fairstop.operators.joins import lookup_join
from fairstop.operators.proximity import PlaceIndex, nearest_within
from fairstop.schemas import PROXIMITY_SCORES
from fairstop.sources.scratch import materialize

# Maps each user-selectable service type to its metric column.
SERVICE_TYPES = {
    "Subway": "subway_count",
    "Schools": "school_count",
    "FQHCs": "fqhc_count",
    "Libraries": "library_count",
    "Parks": "park_count",
    "Food Access": "food_access_score",
}
# Scores are rounded to this many decimals before comparison, so that floating-point error cannot change a flag.
SCORE_DECIMALS = 9

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def stop_amenity_pairs(
    stops: DataFrame, amenities: DataFrame, radius_meters: float
) -> DataFrame:
    """Return every pair of geolocated stop and amenity within `radius_meters` of each other, with the distance."""
    index = PlaceIndex.build(
        amenities.select("amenity_id", "layer", "point", "shape"), radius_meters
    )
    return index.pairs(filter_geolocated_stops(stops)).select(
        "stop_id", "amenity_id", "layer", "meters"
    )


def nearest_amenities(
    stops: DataFrame, amenities: DataFrame, radius_meters: float
) -> DataFrame:
    """Return the nearest amenity per layer for each geolocated stop, or null if none is within `radius_meters`."""
    stop_layers = filter_geolocated_stops(stops).withColumn(
        "layer", F.explode(F.lit(list(LAYERS)))
    )
    nearest = nearest_within(
        stop_layers, amenities, "amenity_id", radius_meters, on=["layer"]
    )
    return nearest.select("stop_id", "layer", "amenity_id", "meters")


def compute_bus_access(
    amenities: DataFrame, stops: DataFrame, stop_routes: DataFrame, radius_meters: float
) -> DataFrame:
    """Count served stops and their routes within `radius_meters` of each amenity, with the nearest stop's distance.

    Amenities with the same geometry are deduplicated into one site. Site-stop pairs far outnumber both inputs, so
    they are computed once, for served stops only, and reference their site by a compact surrogate key.
    """
    hashed_amenities = materialize(
        amenities.withColumn(
            "place", F.expr("unhex(sha1(to_json(struct(point, shape))))")
        )
    )
    locations = hashed_amenities.select("place", "point", "shape").distinct()
    sites = materialize(locations.withColumn("site", F.monotonically_increasing_id()))
    active_stops = materialize(
        served_stops(filter_geolocated_stops(stops), stop_routes)
    )
    site_stop_pairs = materialize(
        PlaceIndex.build(sites.drop("place"), radius_meters)
        .pairs(active_stops)
        .select("site", "stop_id", "meters")
    )
    site_access = lookup_join(
        sites.select("site", "place"),
        _aggregate_site_access(site_stop_pairs, stop_routes),
        "site",
        "inner",
        even=True,
    )
    amenity_access = lookup_join(
        hashed_amenities.select("place", "amenity_id", "layer"),
        site_access.drop("site"),
        "place",
    )
    return amenity_access.drop("place").fillna(0, ["stop_count", "route_count"])


def count_nearby_amenities(
    stops: DataFrame, amenities: DataFrame, radius_meters: float
) -> DataFrame:
    """Count the amenities within `radius_meters` of each distinct stop coordinate, as `<layer>_count` columns.

    Coordinates with no nearby amenity are omitted. Stops and amenities are both deduplicated by location before
    the spatial join, which keeps dense hubs cheap.
    """
    site_index = PlaceIndex.build(
        amenities.groupBy("layer", "point", "shape").count(), radius_meters
    )
    count_exprs = (
        F.expr(f"sum(if(layer = '{layer}', count, 0)) AS {layer}_count")
        for layer in LAYERS
    )
    return (
        site_index.pairs(
            filter_geolocated_stops(stops).select(_COORDINATE_COLUMNS).distinct()
        )
        .groupBy(_COORDINATE_COLUMNS)
        .agg(*count_exprs)
    )


def get_accessible_layers(stops: DataFrame, nearby_counts: DataFrame) -> DataFrame:
    """Return each (`stop_id`, `layer`) pair for which `count_nearby_amenities` found at least one amenity."""
    count_columns = [F.col(f"{layer}_count").alias(layer) for layer in LAYERS]
    layer_counts = lookup_join(
        filter_geolocated_stops(stops), nearby_counts, _COORDINATE_COLUMNS, "inner"
    ).unpivot("stop_id", count_columns, "layer", "count")
    return layer_counts.filter("count > 0").drop("count")


def proximity_scores(
    stops: DataFrame, nearby_counts: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Build the proximity scores table from `stops`, which must have coordinate and `food_access_score` columns.

    Stops without valid coordinates get null counts.
    """
    stops_with_counts = lookup_join(
        stops, nearby_counts, _COORDINATE_COLUMNS
    ).withColumn("located", is_valid_coordinate())
    count_exprs = (
        f"if(located, coalesce({layer}_count, 0), NULL) AS {layer}_count"
        for layer in LAYERS
    )
    metrics = materialize(
        stops_with_counts.selectExpr("stop_id", *count_exprs, "food_access_score")
    )
    return with_weighted_score(metrics, "composite_score", weights).select(
        *PROXIMITY_SCORES.columns
    )


def with_weighted_score(
    metrics: DataFrame, output_column: str, weights: Mapping[str, float]
) -> DataFrame:
    """Add the weighted mean of each stop's non-null metrics, each min-max scaled to 0..1 across all stops."""
    bounds_sql = ", ".join(
        f"struct(min({metric}) AS low, max({metric}) AS high) AS {metric}"
        for metric in weights
    )
    weighted_sum_sql = " + ".join(
        f"{weight}D * coalesce(try_divide({metric} - span.{metric}.low, span.{metric}.high - span.{metric}.low), 0)"
        for metric, weight in weights.items()
    )
    total_weight_sql = " + ".join(
        f"if({metric} IS NULL, 0, {weight}D)" for metric, weight in weights.items()
    )
    metrics_with_bounds = metrics.withColumn(
        "span", metrics.selectExpr(f"struct({bounds_sql})").scalar()
    )
    return metrics_with_bounds.withColumn(
        output_column, F.expr(f"try_divide({weighted_sum_sql}, {total_weight_sql})")
    ).drop("span")


def is_below_threshold(score_column: str, threshold: Column | float) -> Column:
    """Return whether `score_column` is strictly below `threshold`, or null if the score is null."""
    return F.round(score_column, SCORE_DECIMALS) < threshold


def score_sensitivity(
    scores: DataFrame, weights: Mapping[str, float], threshold: float
) -> DataFrame:
    """Compare the weighted score with an equal-weight score. `flips` is true if only one is below `threshold`."""
    return with_weighted_score(
        scores, "equal_weight_score", dict.fromkeys(weights, 1.0)
    ).select(
        "stop_id",
        "composite_score",
        "equal_weight_score",
        F.round(F.expr("composite_score - equal_weight_score"), SCORE_DECIMALS).alias(
            "difference"
        ),
        (
            is_below_threshold("composite_score", threshold)
            != is_below_threshold("equal_weight_score", threshold)
        ).alias("flips"),
    )


def service_access(scores: DataFrame, service_type: str | None = None) -> DataFrame:
    """Unpivot `scores` to one row per stop and service type, optionally restricted to `service_type`."""
    if service_type not in (None, *SERVICE_TYPES):
        raise ValueError(
            f"The service type must be one of {tuple(SERVICE_TYPES)}, not {service_type!r}."
        )
    selected_types = [service_type] if service_type else list(SERVICE_TYPES)
    value_columns = [
        F.col(SERVICE_TYPES[label]).cast("double").alias(label)
        for label in selected_types
    ]
    unpivoted = scores.unpivot(
        ["stop_id", "composite_score"], value_columns, "service_type", "access_value"
    )
    return unpivoted.select(
        "stop_id", "service_type", "access_value", "composite_score"
    )


def filter_geolocated_stops(stops: DataFrame) -> DataFrame:
    """Return the id and coordinates of stops with valid coordinates."""
    return stops.filter(is_valid_coordinate()).select(
        "stop_id", "latitude", "longitude"
    )


def _aggregate_site_access(
    site_stop_pairs: DataFrame, stop_routes: DataFrame
) -> DataFrame:
    """Return the distinct stop count, distinct route count and minimum stop distance per `site`.

    Stops and routes are deduplicated separately, since two distinct counts in one aggregation triple the row count.
    """
    site_stops = site_stop_pairs.groupBy("site", "stop_id").agg(
        F.min("meters").alias("meters")
    )
    site_routes = lookup_join(
        site_stop_pairs.drop("meters"), stop_routes, "stop_id", "inner", fans_out=True
    )
    return (
        site_stops.unionByName(
            site_routes.select("site", "route_id").distinct(), allowMissingColumns=True
        )
        .groupBy("site")
        .agg(
            F.count("stop_id").alias("stop_count"),
            F.count("route_id").alias("route_count"),
            F.min("meters").alias("nearest_meters"),
        )
    )
