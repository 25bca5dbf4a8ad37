"""Community detection on the stop graph, with quality metrics, method selection and tracking over time."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstop.analysis.access import SCORE_DECIMALS
from fairstop.analysis.network import get_graph_stops
from fairstop.analysis.service import count_stop_sightings
from fairstop.analysis.sightings import sightings_per_slot
from fairstop.operators.graph.communities import CommunitySearch
from fairstop.operators.graph.modularity import modularity
from fairstop.operators.joins import lookup_join
from fairstop.operators.ranking import with_tier
from fairstop.session import run_concurrently
from fairstop.sources.scratch import materialize

METHODS = {"leiden": CommunitySearch.leiden, "louvain": CommunitySearch.louvain}


@dataclass(frozen=True)
class ClusteringResults:
    """The `clusters` (method, stop_id, cluster_id) of both methods, and one `quality` row for each method."""

    clusters: DataFrame
    quality: DataFrame

    def with_quality(self) -> DataFrame:
        return self.clusters.join(
            F.broadcast(self.quality.drop("cluster_count")), "method"
        )

    def primary(self) -> DataFrame:
        return (
            self.with_quality()
            .filter("is_primary")
            .select("stop_id", "cluster_id", "method")
        )


def detect_communities(graph: DataFrame, method: str) -> DataFrame:
    """Assign each stop in the graph a `cluster_id`, which is a non-negative hash of its community label."""
    return _run_community_search(CommunitySearch.start(graph), method)


def quality(graph: DataFrame, labels: DataFrame, served_stops: DataFrame) -> DataFrame:
    """Compute cluster count, modularity and coverage for each `labelling` that assigns the graph's stops a `label`.

    Coverage is the share of `served_stops` that belong to a cluster of two or more stops.
    """
    flagged_labels = lookup_join(
        labels, served_stops.selectExpr("stop_id", "true AS served"), "stop_id"
    )
    clusters = flagged_labels.groupBy("labelling", "label").agg(
        F.expr("if(count(*) >= 2, count(served), 0) AS covered")
    )
    covered_counts = clusters.groupBy("labelling").agg(
        F.sum("covered").alias("covered")
    )
    coverage = covered_counts.select(
        "labelling",
        F.try_divide("covered", served_stops.agg(F.count("*")).scalar()).alias(
            "coverage"
        ),
    )
    return modularity(graph, labels.withColumnRenamed("stop_id", "node")).join(
        coverage, "labelling"
    )


def compute_baseline_quality(
    graph: DataFrame,
    stop_tracts: DataFrame,
    stop_routes: DataFrame,
    served_stops: DataFrame,
) -> DataFrame:
    """Compute the `quality` of grouping stops by 'tract' and by first 'route'. Unlabelled stops are singletons."""
    first_routes = stop_routes.groupBy("stop_id").agg(F.min("route_id").alias("route"))
    stops = get_graph_stops(graph).join(
        stop_tracts.selectExpr("stop_id", "tract_id AS tract"), "stop_id", "left"
    )
    stop_groups = stops.join(first_routes, "stop_id", "left").unpivot(
        "stop_id", ["tract", "route"], "labelling", "name"
    )
    labels = stop_groups.selectExpr(
        "stop_id",
        "labelling",
        "coalesce('group ' || name, 'stop ' || stop_id) AS label",
    )
    # Return a row for each baseline even when the graph has no edges to score.
    default_coverage = served_stops.agg(
        F.expr("if(count(*) > 0, 0D, NULL) AS uncovered")
    )
    return (
        default_coverage.selectExpr(
            "explode(array('tract', 'route')) AS labelling", "uncovered"
        )
        .join(quality(graph, materialize(labels), served_stops), "labelling", "left")
        .selectExpr(
            "labelling",
            "coalesce(cluster_count, 0) AS cluster_count",
            "modularity",
            "coalesce(coverage, uncovered) AS coverage",
        )
    )


def compare_methods(
    graph: DataFrame, served_stops: DataFrame, margin: float
) -> ClusteringResults:
    """Run both methods. Leiden is primary if its coverage exceeds Louvain's by more than `margin`."""
    search = CommunitySearch.start(graph)
    results = run_concurrently(
        graph.sparkSession,
        *(partial(_run_community_search, search, method) for method in METHODS),
    )
    tagged_results = (
        df.select(F.lit(method).alias("method"), "*")
        for method, df in zip(METHODS, results)
    )
    clusters = materialize(reduce(DataFrame.union, tagged_results))
    method_quality = quality(
        graph,
        clusters.selectExpr("stop_id", "method AS labelling", "cluster_id AS label"),
        served_stops,
    )
    return ClusteringResults(
        clusters,
        materialize(
            select_primary_method(
                method_quality.withColumnRenamed("labelling", "method"), margin
            )
        ),
    )


def select_primary_method(method_quality: DataFrame, margin: float) -> DataFrame:
    """Add `is_primary` to a two-row DataFrame with `method` and `coverage` columns."""
    signed_coverage = F.expr("if(method = 'leiden', coverage, -coverage)")
    coverage_diff = F.round(F.sum(signed_coverage).over(Window.partitionBy()), 12)
    return method_quality.withColumn(
        "is_primary",
        F.col("method")
        == F.when(coverage_diff > margin, "leiden").otherwise("louvain"),
    )


def summarize(
    clusters: DataFrame,
    positions: DataFrame,
    tier: str | None = None,
    include_stop_ids: bool = True,
) -> DataFrame:
    """Return the size, mean stop frequency and service tier of each cluster.

    With `include_stop_ids`, each row also holds the cluster's sorted `stop_ids`. Modularity keeps cluster sizes near
    the square root of the graph's size, but each array must still fit in one row, so omit them if not needed.
    """
    members = clusters.join(count_stop_sightings(positions), "stop_id", "left")
    stop_id_exprs = (
        [F.expr("sort_array(collect_list(stop_id)) AS stop_ids")]
        if include_stop_ids
        else []
    )
    cluster_stats = members.groupBy("cluster_id").agg(
        *stop_id_exprs,
        F.count("*").alias("stop_count"),
        F.expr("avg(coalesce(sightings, 0)) AS sightings"),
    )
    summary = cluster_stats.withColumn(
        "mean_frequency", sightings_per_slot(positions)
    ).drop("sightings")
    return with_tier(summary, F.round("mean_frequency", SCORE_DECIMALS), tier)


def track(before: DataFrame, after: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Match communities across two periods and classify each transition in the `fate` column.

    Two communities match if at least `min_share` of the smaller one's stops are in the other. Returns one row per
    matched pair: 'persisted' for one-to-one, 'split' for one-to-many, 'merged' for many-to-one and 'regrouped' for
    many-to-many. An unmatched community gets its own row: 'vanished' if in `before`, 'emerged' if in `after`.
    """
    old_clusters = materialize(
        before.selectExpr("stop_id", "cluster_id AS cluster_before")
    )
    new_clusters = materialize(
        after.selectExpr("stop_id", "cluster_id AS cluster_after")
    )
    old_sizes = old_clusters.groupBy("cluster_before").agg(
        F.count("*").alias("stops_before")
    )
    new_sizes = new_clusters.groupBy("cluster_after").agg(
        F.count("*").alias("stops_after")
    )
    overlap_counts = (
        old_clusters.join(new_clusters, "stop_id")
        .groupBy("cluster_before", "cluster_after")
        .agg(F.count("*").alias("shared_stops"))
    )
    matches = materialize(
        overlap_counts.join(old_sizes, "cluster_before")
        .join(new_sizes, "cluster_after")
        .filter(
            F.col("shared_stops") >= min_share * F.least("stops_before", "stops_after")
        )
        .drop("stops_before", "stops_after")
    )
    successors = matches.groupBy("cluster_before").agg(F.count("*").alias("successors"))
    predecessors = matches.groupBy("cluster_after").agg(
        F.count("*").alias("predecessors")
    )
    transition_sql = """CASE WHEN cluster_after IS NULL THEN 'vanished'
                   WHEN cluster_before IS NULL THEN 'emerged'
                   WHEN successors > 1 AND predecessors > 1 THEN 'regrouped'
                   WHEN successors > 1 THEN 'split'
                   WHEN predecessors > 1 THEN 'merged'
                   ELSE 'persisted' END"""
    return (
        matches.join(
            old_sizes.join(successors, "cluster_before", "left"),
            "cluster_before",
            "full",
        )
        .join(
            new_sizes.join(predecessors, "cluster_after", "left"),
            "cluster_after",
            "full",
        )
        .fillna(0, ["stops_before", "stops_after", "shared_stops"])
        .selectExpr(
            "cluster_before",
            "cluster_after",
            f"{transition_sql} AS fate",
            "stops_before",
            "stops_after",
            "shared_stops",
            "shared_stops / (stops_before + stops_after - shared_stops) AS jaccard",
        )
    )


def _run_community_search(search: CommunitySearch, method: str) -> DataFrame:
    labels = METHODS[method](search)
    return labels.selectExpr(
        "node AS stop_id", "shiftrightunsigned(xxhash64(label), 1) AS cluster_id"
    )
