"""Generate route proposals from coverage and inter-borough gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.recommendations import get_outbound_routes
from fairstop.analysis.sightings import get_stop_approaches, count_sightings
from fairstop.functions.geometry import (
    compute_bounding_box,
    extract_vertices,
    with_geometry,
)
from fairstop.operators.joins import lookup_join
from fairstop.operators.proximity import nearest_within
from fairstop.operators.ranking import with_priority
from fairstop.settings import DEFAULTS
from fairstop.sources.scratch import materialize

# Even the shortest detour costs about one stop spacing.
MIN_LEG_METERS = 400.0


def find_gap_sites(
    coverage_gaps: DataFrame, interborough_gaps: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Return each gap tract's bounding-box center and beneficiaries: zero-vehicle households or outbound workers."""
    gaps = coverage_gaps.selectExpr("tract_id", "'coverage' AS gap_type").union(
        interborough_gaps.selectExpr("tract_id", "'interborough'")
    )
    gaps_with_bounds = with_geometry(gaps.join(tracts, "tract_id")).withColumns(
        compute_bounding_box(extract_vertices())
    )
    return gaps_with_bounds.selectExpr(
        "gap_type",
        "tract_id",
        "if(gap_type = 'coverage', zero_vehicle_households, outbound_workers) AS beneficiaries",
        "(min_lat + max_lat) / 2 AS latitude",
        "(min_lon + max_lon) / 2 AS longitude",
    )


def find_branch_points(
    positions: DataFrame, stop_routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the stops an extension can start from, each with the scheduled route most often observed there.

    Any observed route can close a coverage gap. Only a route that leaves the study area can close
    an inter-borough gap.
    """
    sighting_counts = (
        get_stop_approaches(positions)
        .groupBy("stop_id", "route_id")
        .agg(count_sightings())
    )
    outbound_routes = get_outbound_routes(stop_routes, stops).withColumn(
        "leaves", F.lit(True)
    )
    active_stop_routes = lookup_join(
        sighting_counts.join(stop_routes, ["stop_id", "route_id"]),
        outbound_routes,
        "route_id",
    )
    busiest_routes = (
        active_stop_routes.selectExpr(
            "*",
            "explode(if(leaves, array('coverage', 'interborough'), array('coverage'))) AS gap_type",
        )
        .groupBy("gap_type", "stop_id")
        .agg(F.expr("min(struct(-sightings, route_id)).route_id AS route_id"))
    )
    return busiest_routes.join(
        stops.filter("geometry IS NOT NULL").selectExpr("stop_id", "geometry AS point"),
        "stop_id",
    )


def propose(
    gaps: DataFrame,
    branch_points: DataFrame,
    max_meters: float = DEFAULTS.max_extension_meters,
) -> DataFrame:
    """Return one proposal per gap: extend the route at the nearest eligible stop, or add a route if none is in range.

    Gaps of the same type assigned to the same route form a corridor; a corridor with several gaps is proposed as a
    redesign of that route. Corridors are ranked by beneficiaries per kilometer of straight-line legs. A new route
    is costed at `max_meters`.
    """
    gaps = materialize(gaps)
    branch_points = materialize(branch_points)
    nearest = nearest_within(
        gaps,
        branch_points,
        "stop_id",
        max_meters,
        ["gap_type"],
        first_meters=max_meters / 4,
    )
    legs = materialize(
        lookup_join(
            nearest, branch_points.drop("point"), ["gap_type", "stop_id"]
        ).withColumn(
            "corridor_id",
            F.expr("concat(gap_type, ':', coalesce(route_id, 'new:' || tract_id))"),
        )
    )
    total_km = (
        F.sum(
            F.greatest(F.coalesce("meters", F.lit(max_meters)), F.lit(MIN_LEG_METERS))
        )
        / 1000
    )
    corridors = legs.groupBy("corridor_id").agg(
        F.count("*").alias("corridor_tracts"),
        F.round(F.sum("beneficiaries") / total_km, 6).alias("beneficiaries_per_km"),
    )
    ranked = lookup_join(
        legs, with_priority(corridors, "beneficiaries_per_km"), "corridor_id"
    )
    proposal_sql = """CASE WHEN route_id IS NULL THEN 'new_route'
                       WHEN corridor_tracts > 1 THEN 'redesign_corridor'
                       ELSE 'extend_route' END"""
    return ranked.selectExpr(
        "gap_type",
        "tract_id",
        f"{proposal_sql} AS proposal",
        "route_id",
        "stop_id AS from_stop_id",
        "latitude AS to_latitude",
        "longitude AS to_longitude",
        "meters AS extension_meters",
        "beneficiaries",
        "corridor_id",
        "corridor_tracts",
        "beneficiaries_per_km",
        "priority",
    )
