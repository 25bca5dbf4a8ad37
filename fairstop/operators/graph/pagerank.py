"""Weighted PageRank on an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.graph.edges import to_symmetric_arcs
from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

ARCS_PER_SHARD = 50_000
_STEPS_PER_CHECKPOINT = 6


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    arcs_per_shard: int = ARCS_PER_SHARD,
) -> DataFrame:
    """Return one row per `node` with its `degree`, `strength` and PageRank `score`. Scores sum to 1.

    Each score is within the relative `tolerance` of the exact solution. The transition matrix of an undirected graph
    has real eigenvalues, so Chebyshev acceleration (Golub and Varga 1961) applies and needs about a third of the
    steps of power iteration. Each step is one shuffle. The arcs of a hub are sharded to limit skew.
    """
    arcs = to_symmetric_arcs(edges)
    totals = arcs.groupBy("src").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    nodes, graph_metrics = materialize_with_metrics(
        totals.selectExpr(
            "*",
            f"ceil(degree / {arcs_per_shard}) AS shards",
            "monotonically_increasing_id() AS id",
        ),
        nodes=F.count("*"),
        hubs=F.expr("count_if(shards > 1)"),
    )
    arcs_with_dst_id = lookup_join(
        arcs, nodes, "dst", "inner", columns={"src": "dst", "id": "to"}
    )
    outgoing = materialize(
        lookup_join(arcs_with_dst_id, nodes, "src", "inner")
        .groupBy("id", F.expr("pmod(xxhash64(dst), shards) AS shard"))
        .agg(F.expr("collect_list(struct(to, weight / strength AS share)) AS arcs"))
        # A self-loop with a null share carries the node's own state through each step.
        .withColumn(
            "arcs",
            F.expr("array_append(arcs, struct(id AS to, double(NULL) AS share))"),
        )
    )

    # Scores are scaled to a mean of 1 while iterating.
    state = nodes.selectExpr(
        "id", "shards", "1D AS score", "1D AS earlier", "double(NULL) AS boost"
    )
    while True:
        previous_state = state
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = _propagate_scores(
                state, outgoing, damping, sharded=graph_metrics["hubs"] > 0
            )
        # Residuals below `tolerance` times the teleport term bound every relative error by `tolerance`.
        # The part of a residual due to floating-point rounding of a large score is ignored.
        state, metrics = materialize_with_metrics(
            state, residual=F.expr("coalesce(max(residual - 1e-12 * score), 0D)")
        )
        drop_materialized(previous_state)
        if metrics["residual"] <= tolerance * (1 - damping):
            break
    score = (F.col("earlier") / graph_metrics["nodes"]).alias("score")
    return nodes.join(state, "id").select(
        F.expr("src AS node"), "degree", "strength", score
    )


def _propagate_scores(
    state: DataFrame, outgoing: DataFrame, damping: float, sharded: bool
) -> DataFrame:
    """Propagate scores along the arcs for one step. `residual` refers to the input score, returned as `earlier`."""
    if sharded:
        state = state.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    state_aggs = (
        f"max({col}) FILTER (WHERE share IS NULL) AS {col}"
        for col in ("shards", "score", "earlier", "boost")
    )
    power_step = f"({1 - damping}D + {damping}D * inflow)"
    return (
        outgoing.join(state.hint("shuffle_hash"), ["id", "shard"] if sharded else "id")
        .selectExpr("*", "inline(arcs)")
        .groupBy("to")
        .agg(F.expr("sum(score * share) AS inflow"), *map(F.expr, state_aggs))
        .selectExpr(
            "to AS id",
            "shards",
            f"earlier + coalesce(boost, 1D) * ({power_step} - earlier) AS score",
            "score AS earlier",
            f"1 / (1 - {damping**2 / 4}D * coalesce(boost, 2D)) AS boost",
            f"abs({power_step} - score) AS residual",
        )
    )
