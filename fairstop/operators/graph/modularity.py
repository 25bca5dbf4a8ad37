"""Modularity (Newman and Girvan 2004) of given clusterings of a graph's nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.graph.edges import to_symmetric_arcs
from fairstop.operators.joins import ROWS_PER_SALT, lookup_join
from fairstop.operators.sizing import materialize_lookup


def modularity(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the `cluster_count` and `modularity` of every `labelling` in one pass over the edges.

    `labels` must give every `node` one non-null `label` per `labelling`. A node's labels are collected into one
    array, so each edge is shuffled once per endpoint regardless of the number of labellings.
    """
    label_array = F.expr("sort_array(collect_list(struct(labelling, label))) AS own")
    lookup = materialize_lookup(labels.groupBy("node").agg(label_array))
    no_skew = (
        to_symmetric_arcs(edges)
        .groupBy("src")
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .isEmpty()
    )
    with_src = lookup_join(
        edges,
        lookup,
        "src",
        "inner",
        columns={"node": "src", "own.label": "starts"},
        even=no_skew,
    )
    with_both = lookup_join(
        with_src,
        lookup,
        "dst",
        "inner",
        columns={"node": "dst", "own": "ends"},
        even=no_skew,
    )
    cluster_edges = with_both.selectExpr(
        "inline(arrays_zip(starts, ends))", "weight"
    ).selectExpr(
        "starts AS src",
        "ends.label AS dst",
        "ends.labelling",
        "double(weight) AS weight",
    )
    clusters = (
        to_symmetric_arcs(cluster_edges)
        .groupBy("labelling", "src")
        .agg(
            F.expr("sum(if(src = dst, weight, 0)) AS inside"),
            F.sum("weight").alias("strength"),
        )
    )
    return clusters.groupBy("labelling").agg(
        F.count("*").alias("cluster_count"),
        F.expr(
            "sum(inside) / sum(strength) - sum(strength * strength) / pow(sum(strength), 2) AS modularity"
        ),
    )
