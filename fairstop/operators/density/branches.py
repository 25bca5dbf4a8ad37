"""Distributed excess-of-mass selection for components that are too large for a single task.

A *branch* is a site and everything that merges into it (see `hosts`), ordered by link length. Sizes and
stabilities are running totals along a branch, so even a branch that absorbs most of the map is evaluated in
parallel. Branch nesting depth is logarithmic. Branches are evaluated bottom-up, and the selected clusters are
then propagated top-down. Terminology and results match `merging`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.density.hosts import find_merge_parents
from fairstop.operators.density.merging import LINK_ENDPOINTS, NOISE, STATE_FIELDS
from fairstop.operators.joins import lookup_join
from fairstop.operators.ranking import with_running_totals, value_bucket
from fairstop.operators.sequences import PartitionedSequences
from fairstop.sources.scratch import materialize


def resolve_branches(
    links: DataFrame, region_masks: Sequence[int], min_size: int, links_per_task: int
) -> DataFrame:
    """Return the final outcome for every site that is an endpoint of `links`."""
    src, dst = (
        links.selectExpr(
            f"{endpoint} AS site",
            *(f"{endpoint}_{name} AS {name}" for name in STATE_FIELDS),
        )
        for endpoint in LINK_ENDPOINTS
    )
    sites = materialize(
        src.union(dst)
        .distinct()
        .join(find_merge_parents(links, region_masks, links_per_task), "site", "left")
    )
    layers = [sites.filter("host IS NULL")]
    while True:
        children = materialize(
            lookup_join(
                sites, layers[-1].selectExpr("site AS host"), "host", "left_semi"
            )
        )
        if children.isEmpty():
            break
        layers.append(children)

    evaluated_layers = []
    for layer in reversed(layers):
        child_states = [
            child_layer.select("host", "ending.*")
            for child_layer in evaluated_layers[-1:]
        ]
        events = reduce(
            DataFrame.union, child_states, layer.select("site", *STATE_FIELDS)
        )
        evaluated_layers.append(
            materialize(_evaluate_branches(layer, events, min_size))
        )

    outcomes = [_as_roots(evaluated_layers.pop())]
    while evaluated_layers:
        outcomes.append(
            materialize(_propagate_from_parents(evaluated_layers.pop(), outcomes[-1]))
        )
    # A site that is already a cluster can close, and be selected, at the first step of its own branch.
    selected_at_first_step = (
        "began_with_split AND stability > 0 AND stability >= inherited"
    )
    selected_expr = f"coalesce(chosen_later, chosen, if({selected_at_first_step}, struct(site AS cluster, level AS closed_at), NULL))"
    resolved = reduce(DataFrame.unionByName, outcomes).withColumn(
        "winner", F.expr(selected_expr)
    )
    return resolved.selectExpr(
        "site",
        f"coalesce(winner.cluster, {NOISE}) AS cluster",
        "coalesce(winner.closed_at, 0) AS closed_at",
        "if(greatest(stability, inherited) > 0, 0, greatest(began_at, joined_later)) AS joined_at",
        "root.*",
    )


def _evaluate_branches(layer: DataFrame, events: DataFrame, min_size: int) -> DataFrame:
    """Add each branch's final state (`ending`) and the last cluster selected over its children (`chosen`)."""
    steps = materialize(
        events.groupBy("site", F.expr("level AS value")).agg(
            F.expr("sum(size) AS points"),
            F.expr("sum(size / level) AS mass"),
            F.expr("sum(greatest(stability, inherited)) AS worth"),
            F.expr("count_if(greatest(stability, inherited) > 0) AS clusters"),
            *(F.sum(name).alias(name) for name in ("stability", "inherited")),
        )
    )
    births = materialize(_find_cluster_births(steps, min_size))
    # A cluster is selected if its stability beats its descendants' best total, so the last one selected has the
    # largest surplus.
    consecutive_births = PartitionedSequences.of(
        births, ["site"], ["value", "accrued", "head_start", "worth"], value_bucket()
    ).pairs()
    surplus = (
        "previous.head_start + (current.accrued - previous.accrued) - previous.worth"
    )
    candidates = consecutive_births.selectExpr(
        "site", f"struct({surplus} AS surplus, current.value AS closed_at) AS offer"
    ).union(
        births.filter("is_first").selectExpr(
            "site", "struct(first_surplus AS surplus, 0D AS closed_at)"
        )
    )
    summaries = (
        steps.groupBy("site").agg(
            *(F.sum(name).alias(name) for name in ("points", "mass", "worth"))
        ),
        candidates.groupBy("site").agg(F.max("offer").alias("best")),
        births.groupBy("site").agg(
            F.expr("min(struct(value, is_split)) AS first"),
            F.expr("max(struct(value, accrued, head_start)) AS last"),
        ),
    )
    ending = """struct(points AS size, joins_at AS level,
                       coalesce(last.head_start + if(joins_at > last.value, mass - points / joins_at - last.accrued, 0),
                                0) AS stability,
                       coalesce(best.surplus + worth, 0) AS inherited)"""
    return reduce(
        lambda joined, summary: joined.join(summary, "site", "left"), summaries, layer
    ).selectExpr(
        *layer.columns,
        f"{ending} AS ending",
        "if(best.closed_at > 0, struct(site AS cluster, best.closed_at), NULL) AS chosen",
        "first.value AS began_at",
        "first.is_split AS began_with_split",
    )


def _find_cluster_births(steps: DataFrame, min_size: int) -> DataFrame:
    """Return the steps where a branch starts a cluster: on first reaching `min_size`, and wherever clusters merge.

    `accrued` is the cumulative stability of the whole branch. If a single cluster merges into an undersized
    branch, that cluster continues and its stability is carried over as `head_start`.
    """
    return (
        with_running_totals(steps, ["points", "mass", "worth"], ["site"])
        .selectExpr(
            "*",
            f"points_below < {min_size} AND points_below + points >= {min_size} AS is_first",
            f"clusters + int(points_below >= {min_size}) >= 2 AS is_split",
        )
        .filter("is_first OR is_split")
        .selectExpr(
            "site",
            "value",
            "is_first",
            "is_split",
            "mass_below - points_below / value AS accrued",
            "if(is_split, 0, stability) AS head_start",
            "if(is_split, 0, inherited - worth) AS first_surplus",
            "worth_below + worth AS worth",
        )
    )


def _as_roots(branches: DataFrame) -> DataFrame:
    return branches.selectExpr(
        "*",
        "CAST(NULL AS struct<cluster: bigint, closed_at: double>) AS chosen_later",
        "0D AS joined_later",
        "struct(site AS label, ending.size, ending.inherited) AS root",
    )


def _propagate_from_parents(branches: DataFrame, parents: DataFrame) -> DataFrame:
    """Add the outcome that applies to each whole branch from the level at which it merges into its parent."""
    parent_outcomes = parents.selectExpr(
        "site AS host",
        "struct(chosen, chosen_later, joined_later, began_at, began_with_split, root) AS above",
    )
    is_cluster = "greatest(ending.stability, ending.inherited) > 0"
    selected_at_merge = f"""{is_cluster} AND ending.stability >= ending.inherited
                         AND (joins_at > above.began_at OR above.began_with_split)"""
    return lookup_join(branches, parent_outcomes, "host", "inner").selectExpr(
        *branches.columns,
        f"""coalesce(above.chosen_later,
                     if(above.chosen.closed_at > joins_at, above.chosen, NULL),
                     if({selected_at_merge}, struct(site AS cluster, joins_at AS closed_at), NULL)) AS chosen_later""",
        f"if({is_cluster}, 0, greatest(joins_at, above.began_at, above.joined_later)) AS joined_later",
        "above.root",
    )
