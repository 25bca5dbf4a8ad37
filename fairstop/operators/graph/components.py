"""Connected components by repeated contraction."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.graph.edges import to_symmetric_arcs, resolve_labels, relabel
from fairstop.operators.sizing import materialize_lookup
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per `node` with the `label` of its component. Use a self-loop to include an isolated node.

    Each iteration labels every node with the lowest-hash id among itself and its neighbours, then contracts the graph.
    This removes a constant fraction of the nodes even from a long chain, so the iteration count is logarithmic in the
    graph size, regardless of diameter. Once at most `edges_per_task` edges remain, a single task finishes them.
    """
    levels = []
    edges = materialize(edges.select("src", "dst"))
    while True:
        src_key, dst_key = (
            f"struct(xxhash64({col}, {len(levels)}) AS draw, {col} AS label)"
            for col in ("src", "dst")
        )
        min_hash_label = F.expr(f"min(least({src_key}, {dst_key})).label AS label")
        levels.append(
            materialize_lookup(
                to_symmetric_arcs(edges)
                .groupBy(F.expr("src AS node"))
                .agg(min_hash_label)
            )
        )
        cross_edges = relabel(edges, levels[-1]).where("src != dst")
        contracted = cross_edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
        previous_edges = edges
        edges, metrics = materialize_with_metrics(contracted, edges=F.count("*"))
        drop_materialized(previous_edges)
        if metrics["edges"] <= edges_per_task:
            break
    if metrics["edges"]:
        levels.append(
            materialize_lookup(
                edges.groupBy().applyInPandas(
                    _label_components_locally, levels[0].schema
                )
            )
        )
    return resolve_labels(levels)


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of `a[i]` and `b[i]` by union-find. `group` maps each item to the lowest item of its group."""
    group = group.copy()
    while (unmerged := group[a] != group[b]).any():
        a, b = group[a[unmerged]], group[b[unmerged]]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]
    return group


def _label_components_locally(edges: pd.DataFrame) -> pd.DataFrame:
    endpoint_codes, nodes = pd.factorize(
        pd.concat([edges["src"], edges["dst"]]), sort=True
    )
    group = merge_groups(np.arange(len(nodes)), *endpoint_codes.reshape(2, -1))
    return pd.DataFrame({"node": nodes, "label": nodes[group]})
