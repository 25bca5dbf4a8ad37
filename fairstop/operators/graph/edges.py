"""Helpers shared by the multilevel graph contraction algorithms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import materialize_if_large


def to_symmetric_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into two arcs, one per direction, in a single scan."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))",
        *other_columns,
    )


def relabel(edges: DataFrame, groups: DataFrame, even: bool = False) -> DataFrame:
    """Replace each endpoint that is a `node` in `groups` with its `label`. Set `even` if no hubs skew the join keys."""
    groups = materialize_if_large(groups)
    for endpoint in ("src", "dst"):
        labelled = lookup_join(
            edges,
            groups,
            endpoint,
            columns={"node": endpoint, "label": "label"},
            even=even,
        )
        edges = labelled.withColumn(endpoint, F.coalesce("label", endpoint)).drop(
            "label"
        )
    return edges


def resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the final `label` of each first-level `node`, where each level's labels are the next level's nodes.

    The levels are joined from smallest to largest, so the full node list is joined only once. A label with no match
    in a later level is final.
    """
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        joined = lookup_join(
            level, resolved, "label", columns={"node": "label", "label": "later"}
        )
        resolved = joined.selectExpr("node", "coalesce(later, label) AS label")
    return resolved.select("node", "label")
