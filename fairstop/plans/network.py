"""Graph analysis and community detection on the stop network."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.analysis import communities, network
from fairstop.jobs.reports import write_clustering
from fairstop.plans.outputs import resolve_output_dir
from fairstop.schemas import STOP_CLUSTERS
from fairstop.session import run_concurrently
from fairstop.settings import DEFAULTS, Settings
from fairstop.sources.tables import StoredTable
from fairstop.study import Study


def stop_graph(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the stop graph, with edges weighted by the number of observed stop-to-stop transitions."""
    return network.stop_graph(Study(spark, data_dir, settings).positions)


def network_components(
    spark: SparkSession,
    data_dir: str,
    min_weight: int = network.MIN_REGULAR_TRANSITIONS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the connected components formed by regular bus movements, including isolated stops."""
    return network.find_stop_components(
        Study(spark, data_dir, settings).graph, min_weight
    )


def transit_hubs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each stop's centrality in the observed network using weighted PageRank."""
    return network.compute_centrality(Study(spark, data_dir, settings).graph)


def low_service_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group low-service stops into zones, transitively linking stops within walking distance of each other."""
    study = Study(spark, data_dir, settings)
    return network.low_service_zones(
        study.frequencies, study.feed_stops, settings.walk_meters
    )


def rides_to_leave_borough(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the number of bus rides needed to leave the study area from each stop."""
    study = Study(spark, data_dir, settings)
    return network.compute_rides_to_exit(study.stops, study.stop_routes)


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of stops linked by frequent bus movements, using the Louvain method."""
    return communities.detect_communities(stop_graph(spark, data_dir), "louvain")


def leiden_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of stops using the Leiden method, which guarantees that each is connected."""
    return communities.detect_communities(stop_graph(spark, data_dir), "leiden")


def partition_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute modularity and coverage for stops grouped by tract and by route, as community detection baselines."""
    study = Study(spark, data_dir, settings)
    return communities.compute_baseline_quality(
        *study.layers("graph", "stop_tracts", "stop_routes", "served_stops")
    )


def primary_clustering(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run Leiden and Louvain, publish the primary clustering and both quality scores, and return both clusterings."""
    return write_clustering(
        Study(spark, data_dir, settings), resolve_output_dir(spark, out_dir)
    ).with_quality()


def cluster_summary(
    spark: SparkSession,
    data_dir: str,
    tier: str | None = None,
    list_members: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each primary community's size, service tier and optionally members, filtered by `tier` if given.

    If `settings.tables_dir` is set, use the clusters that `primary_clustering` published there.
    """
    study = Study(spark, data_dir, settings)
    if settings.tables_dir:
        clusters = StoredTable.under(
            spark, settings.tables_dir, STOP_CLUSTERS
        ).read_existing()
    else:
        comparison = communities.compare_methods(
            *study.layers("graph", "served_stops"), settings.coverage_margin
        )
        clusters = comparison.primary()
    return communities.summarize(clusters, study.positions, tier, list_members)


def track_communities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track which Leiden communities persist, split, merge, vanish or emerge across the network redesign."""
    positions = Study(spark, data_dir, settings).positions

    def detect_for_period(period_filter: Column) -> DataFrame:
        return communities.detect_communities(
            network.stop_graph(positions.filter(period_filter)), "leiden"
        )

    is_before = F.col("collected_at") < F.lit(settings.redesign_at)
    return communities.track(
        *run_concurrently(
            spark,
            partial(detect_for_period, is_before),
            partial(detect_for_period, ~is_before),
        )
    )
