"""Graph analysis of the observed bus network: connected components, centrality and low-service zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.access import filter_geolocated_stops
from fairstop.analysis.service import MAX_PAUSE_MINUTES, is_within_max_pause
from fairstop.analysis.sightings import get_stop_approaches
from fairstop.analysis.timetable import get_exit_stops
from fairstop.functions.slots import slot_hour
from fairstop.operators.graph.components import connected_components
from fairstop.operators.graph.edges import to_symmetric_arcs
from fairstop.operators.graph.hops import hops_to_targets
from fairstop.operators.graph.pagerank import pagerank
from fairstop.operators.joins import lookup_join
from fairstop.operators.linking import link_nearby
from fairstop.operators.sequences import PartitionedSequences
from fairstop.sources.scratch import materialize

MIN_REGULAR_TRANSITIONS = 3


def stop_graph(
    positions: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES
) -> DataFrame:
    """Build undirected edges between stops, weighted by how often a vehicle on one route approaches them consecutively."""
    fields = ["collected_at", "position_id", "stop_id", "slot"]
    previous = F.col("previous")
    current = F.col("current")
    endpoints = (previous["stop_id"], current["stop_id"])
    return (
        PartitionedSequences.of(
            get_stop_approaches(positions),
            ["route_id", "vehicle_id"],
            fields,
            slot_hour(F.col("slot")),
        )
        .pairs()
        .filter(
            (endpoints[0] != endpoints[1])
            & is_within_max_pause(previous, current, max_pause_minutes)
        )
        .groupBy(F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst"))
        .agg(F.count("*").alias("weight"))
    )


def get_graph_stops(graph: DataFrame) -> DataFrame:
    """Return the distinct stops that are an endpoint of any edge."""
    return to_symmetric_arcs(graph).selectExpr("src AS stop_id").distinct()


def find_stop_components(
    graph: DataFrame, min_weight: int = MIN_REGULAR_TRANSITIONS
) -> DataFrame:
    """Find connected components over edges of at least `min_weight`, each identified by its smallest `stop_id`."""
    frequent_edges = graph.filter(F.col("weight") >= min_weight).select("src", "dst")
    members = connected_components(
        frequent_edges.union(get_graph_stops(graph).select("stop_id", "stop_id"))
    )
    return _with_group_stats(
        members.withColumnRenamed("node", "stop_id"),
        F.min("stop_id").alias("component_id"),
        F.count("*").alias("component_size"),
    )


def compute_centrality(graph: DataFrame) -> DataFrame:
    """Compute the degree, strength and weighted PageRank of every stop in the graph."""
    return pagerank(graph).selectExpr(
        "node AS stop_id", "degree", "strength", "score AS hub_score"
    )


def low_service_zones(
    frequencies: DataFrame, stops: DataFrame, meters: float
) -> DataFrame:
    """Group geolocated 'Low' tier stops into zones by transitively linking those within `meters` of each other.

    Each zone is identified by its smallest `stop_id`.
    """
    low_tier_stops = materialize(
        frequencies.filter("service_quality_tier = 'Low'").join(
            filter_geolocated_stops(stops), "stop_id"
        )
    )
    members = connected_components(
        link_nearby(low_tier_stops, "stop_id", meters)
    ).withColumnRenamed("node", "stop_id")
    return _with_group_stats(
        members.join(low_tier_stops.select("stop_id", "sightings"), "stop_id"),
        F.min("stop_id").alias("zone_id"),
        F.count("*").alias("zone_size"),
        F.sum("sightings").alias("zone_sightings"),
    )


def compute_rides_to_exit(stops: DataFrame, stop_routes: DataFrame) -> DataFrame:
    """Compute the fewest rides from each row of `stops` to a stop outside the study area, or null if none is reachable."""
    known_stop_routes = lookup_join(
        stop_routes, stops.select("stop_id"), "stop_id", "left_semi"
    )
    hops = hops_to_targets(
        known_stop_routes, "stop_id", "route_id", get_exit_stops(stops)
    )
    return stops.join(hops, "stop_id", "left").selectExpr(
        "stop_id", "int(hops) AS rides"
    )


def _with_group_stats(members: DataFrame, *aggregations: Column) -> DataFrame:
    """Compute `aggregations` per `label` and join the results back to each stop."""
    members = materialize(members)
    group_stats = members.groupBy("label").agg(*aggregations)
    return lookup_join(
        members.select("stop_id", "label"), group_stats, "label", "inner"
    ).drop("label")
