"""One level of community detection, implemented as Spark jobs.

Each local-moving sweep partitions the communities into blocks of bounded size. A block receives one row for each of
its nodes, with the adjacency list, and one for each neighbour, with its community. The blocks then move their nodes
in parallel (see `blocks`). Communities in the same `lot`, a graph partition with a small edge cut, go to the same
block. Without lots, the communities are hash-partitioned by id.

A level ends when no node needs re-evaluation. Each node tracks its `slack`, the margin of its community over any
other, and becomes `unsettled` once its neighbours' moves may have exhausted that margin. A sweep reads only the arcs
of communities with such a node, and only the affected communities are re-aggregated. All sweeps after the first are
therefore small and do not shuffle the rest of the graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.operators.graph.blocks import (
    NO_ID,
    Block,
    restrict_to_communities,
    reset_to_singletons,
    finish_levels,
    compute_margin_over_masked,
    compute_slack_losses,
    decode_block,
    restore_ids,
)
from fairstop.operators.graph.edges import relabel
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import materialize_lookup
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
)

_MIN_BLOCKS = 4
_MEMBER_COLUMNS = ["node", "community", "strength", "degree", "lot", "slack"]
_SWEEP_SCHEMA = """node string, community string, strength long, degree long, lot int, slack double,
            moved boolean, again boolean, loss long, worst long, home string"""
_AFFECTED_COMMUNITY_EXPR = "coalesce(community, home)"
_UNSETTLED_ARCS_EXPR = "coalesce(sum(if(unsettled, degree, 0)), 0)"
_RANDOM_DRAW_RANGE = 1 << 20
_WALK_DOUBLINGS = 2


@dataclass(frozen=True)
class Level:
    """A graph of `size` materialized `arcs`, one per direction of each edge, whose weights sum to `strength`."""

    arcs: DataFrame
    size: int
    strength: int
    resolution: float
    arcs_per_block: int

    def move(
        self,
        start: DataFrame | None,
        afresh: bool = False,
        lots: DataFrame | None = None,
    ) -> DataFrame:
        """Run local moving to convergence and return each node's `community`, `strength`, `degree` and `lot`.

        Nodes begin in their community from `start`, or as singletons, and in their lot from `lots`. With `afresh`,
        `start` only defines the initial blocks, which become the lots if the graph is larger than a block. A second
        sweep then covers only the communities that arcs between lots could affect.
        Concurrent blocks can undo each other's moves, so whenever a sweep makes no fewer moves than the previous one,
        the fraction of communities sampled for the next is halved. In the limit, one block runs at a time.
        """
        initial = (
            self.sweep_once(start, afresh=True) if afresh else self._members(start)
        )
        if lots is not None:
            initial = initial.drop("lot").join(lots, "node")
        state, pending = self._place(
            initial,
            F.lit(not afresh) | F.expr("lot IS NULL OR slack < 0") | self._is_hub,
        )
        fraction, move_rate, sweep = 1.0, math.inf, 0
        while pending["arcs"]:
            sweep = sweep + 1
            num_blocks = math.ceil(pending["arcs"] / self.arcs_per_block)
            fraction = max(fraction, 1 / num_blocks)
            sample_hash = F.pmod(
                F.xxhash64("community", F.lit(-sweep)), F.lit(_RANDOM_DRAW_RANGE)
            )
            chosen = F.col("unsettled") & (sample_hash < fraction * _RANDOM_DRAW_RANGE)
            swept, moves = self._sweep(
                state, chosen, pending, math.ceil(fraction * num_blocks), sweep
            )
            # A hub's arcs are pre-aggregated, so any move invalidates all hubs, and a hub's move invalidates all nodes.
            hub_invalidated = self._is_hub & F.lit(moves["nodes"] > 0) | F.lit(
                moves["hubs"] > 0
            )
            skipped, unaffected = self._set_aside(
                state.where(~chosen), swept, moves["communities"]
            )
            members = _update_slack(swept, skipped)
            unsettled = F.expr("again OR slack < 0") | hub_invalidated
            previous_state, (state, pending) = state, self._place(
                members, unsettled, unaffected
            )
            drop_materialized(previous_state, swept)
            previous_rate = move_rate or math.inf
            move_rate = moves["nodes"] / fraction
            fraction = (
                min(2 * fraction, 1.0) if move_rate < previous_rate else fraction / 2
            )
        return state

    def sweep_once(self, start: DataFrame | None, afresh: bool = False) -> DataFrame:
        """Run local moving like `move`, but stop after a single sweep over all nodes."""
        state, pending = self._place(self._members(start), F.lit(True))
        members, _ = self._sweep(state, F.lit(True), pending, self._blocks, 0, afresh)
        drop_materialized(state)
        return members

    def gather(self, full: float) -> DataFrame:
        """Assign each `node` an approximate `community` by following the heaviest arc for a few steps.

        These walks soon end in two nodes that select each other, or at one that stays because its strength is at least
        `full`. Each node needs only its own adjacency list, so no arcs are shuffled. A hash selects one of the last two
        nodes of a walk, which shrinks even a long chain of increasing weights by a constant fraction.
        """
        sort_key = "struct(other != node, weight, xxhash64(least(node, other), greatest(node, other)), other AS id)"
        heaviest = F.expr(
            f"array_max(zip_with(ends, weights, (other, weight) -> {sort_key})).id"
        )
        is_full = (
            F.expr("aggregate(weights, 0L, (total, weight) -> total + weight)") >= full
        )
        walks = self._links.select(
            "node", F.when(is_full, F.col("node")).otherwise(heaviest).alias("last")
        )
        walks, (_, has_hubs) = walks.withColumn("before", F.col("node")), self._nodes
        for _ in range(_WALK_DOUBLINGS):
            walks = materialize_lookup(walks)
            column_map = {"node": "via", "before": "before", "last": "last"}
            midpoints = walks.selectExpr("node", "last AS via")
            walks = lookup_join(
                midpoints, walks, "via", "inner", columns=column_map, even=not has_hubs
            ).drop("via")
        community_expr = f"if(xxhash64(before, {self.size}) < xxhash64(last, {self.size}), before, last)"
        return materialize(walks.selectExpr("node", f"{community_expr} AS community"))

    def refine(self, state: DataFrame) -> DataFrame:
        """Return each node's `community` from `move`, with its connected subcommunity as `label`.

        Only intra-community arcs matter, so neighbours are looked up only for communities split across blocks.
        """
        task = partial(_refine_block, self._scale)
        schema = "node string, community string, label string"
        node_count, split_count = state.agg(
            F.count("*"), F.count_if(F.col("parts") > 1)
        ).first()
        rows = self._deal(state, node_count, self._blocks, 0)
        if split_count:
            split_rows = self._deal(
                state.where("parts > 1"), split_count, self._blocks, 0
            )
            rows = _union_neighbours(
                rows,
                self._neighbours(
                    split_rows, self.size, state.where("parts > 1"), F.lit(True)
                ),
            )
        return materialize_lookup(_apply_per_block(rows, self._blocks, task, schema))

    def contract(self, groups: DataFrame) -> Level:
        """Build the next level, whose nodes are the labels of `groups`. Arcs within a group become a self-loop.

        Only one arc per edge is relabelled, carrying the weight of both. The reverse arc is restored after aggregation.
        """
        _, has_hubs = self._nodes
        exploded = self._links.selectExpr(
            "node AS src", "inline(arrays_zip(ends, weights)) AS (dst, weight)"
        )
        edges = (self.arcs if has_hubs else exploded).where("src <= dst")
        edges = edges.withColumn("weight", F.expr("if(src = dst, weight, 2 * weight)"))
        edge_key = (
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
        )
        aggregated = (
            relabel(edges, groups, even=not has_hubs)
            .groupBy(*edge_key)
            .agg(F.sum("weight").alias("weight"))
        )
        symmetric = aggregated.selectExpr(
            "inline(array_distinct(array(struct(src, dst), struct(dst AS src, src AS dst))))",
            "if(src = dst, weight, weight div 2) AS weight",
        )
        arcs, metrics = materialize_with_metrics(symmetric, size=F.count("*"))
        return replace(self, arcs=arcs, size=metrics["size"])

    def finish(self, start: DataFrame | None, refine: bool) -> DataFrame:
        """Return the final `label` of each `node` for a level that fits in a single block."""
        if start is None:
            arcs = self.arcs.withColumn("src_community", F.col("src"))
        else:
            arcs = lookup_join(
                self.arcs,
                start.selectExpr("node AS src", "community AS src_community"),
                "src",
            )
        task = partial(finish_levels, scale=self._scale, refine=refine)
        return materialize_lookup(
            arcs.groupBy().applyInPandas(
                lambda rows: task(rows), "node string, label string"
            )
        )

    @property
    def _scale(self) -> float:
        return self.resolution / self.strength

    @property
    def _blocks(self) -> int:
        return max(_MIN_BLOCKS, math.ceil(self.size / self.arcs_per_block))

    @property
    def _is_hub(self) -> Column:
        return F.expr(f"coalesce(degree > {self.arcs_per_block}, false)")

    @cached_property
    def _nodes(self) -> tuple[DataFrame, bool]:
        """The node table, and whether any node is a hub with more arcs than fit in a block."""
        aggregations = (F.sum("weight").alias("strength"), F.count("*").alias("degree"))
        nodes = self.arcs.groupBy(F.expr("src AS node")).agg(*aggregations)
        nodes, metrics = materialize_with_metrics(nodes, hubs=F.count_if(self._is_hub))
        return nodes, metrics["hubs"] > 0

    @cached_property
    def _links(self) -> DataFrame:
        """The adjacency list of each `node`, as `ends` and `weights`. A hub has only a zero-weight self-loop.

        The rows are bucketed by node, so joins with this table shuffle only the other side.
        """
        (nodes, has_hubs), arcs = self._nodes, self.arcs.selectExpr(
            "src AS node", "dst", "weight"
        )
        if has_hubs:
            hub_loops = nodes.where(self._is_hub).selectExpr(
                "node", "node AS dst", "0L AS weight"
            )
            arcs = lookup_join(
                arcs, hub_loops.select("node"), "node", "left_anti"
            ).union(hub_loops)
        by_node = arcs.repartition(self._blocks, "node").groupBy("node")
        collected = by_node.agg(F.expr("collect_list(struct(dst, weight)) AS links"))
        adjacency = collected.selectExpr(
            "node", "links.dst AS ends", "links.weight AS weights"
        )
        return materialize_bucketed(adjacency, "node", self._blocks)

    def _members(self, start: DataFrame | None) -> DataFrame:
        nodes = self._nodes[0].selectExpr("*", "int(NULL) AS lot", "0D AS slack")
        return (
            nodes.withColumn("community", F.col("node"))
            if start is None
            else nodes.join(start, "node")
        )

    def _set_aside(
        self, skipped: DataFrame, swept: DataFrame, num_affected: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split `skipped` into nodes a sweep may have affected and the rest, which is None unless cheap to identify."""
        _, has_hubs = self._nodes
        if has_hubs or num_affected > self.arcs_per_block:
            return skipped, None
        communities = F.broadcast(
            swept.selectExpr(f"{_AFFECTED_COMMUNITY_EXPR} AS community").distinct()
        )
        return skipped.join(communities, "community", "left_semi"), skipped.join(
            communities, "community", "left_anti"
        )

    def _place(
        self, members: DataFrame, unsettled: Column, unaffected: DataFrame | None = None
    ) -> tuple[DataFrame, dict[str, int]]:
        """Join nodes to their community's aggregates, and count the `nodes` and `arcs` in `unsettled` communities.

        The `unaffected` nodes keep their existing aggregates.
        """
        community_stats = members.groupBy("community").agg(
            F.sum("strength").alias("total"),
            F.expr(f"ceil(2 * sum(degree) / {self.arcs_per_block}) AS parts"),
            F.expr("min_by(lot, xxhash64(node)) AS lot"),
            F.bool_or(unsettled).alias("unsettled"),
        )
        state = (
            members.select(_MEMBER_COLUMNS)
            .drop("lot")
            .join(community_stats, "community")
        )
        if unaffected is not None:
            state = state.unionByName(unaffected)
        return materialize_with_metrics(
            state, nodes=F.count_if("unsettled"), arcs=F.expr(_UNSETTLED_ARCS_EXPR)
        )

    def _sweep(
        self,
        state: DataFrame,
        chosen: Column,
        left: dict[str, int],
        num_blocks: int,
        sweep: int,
        afresh: bool = False,
    ) -> tuple[DataFrame, dict[str, int]]:
        """Run one sweep and return the updated `chosen` nodes and their neighbours' slack losses, plus metrics.

        The metrics count the `nodes` and `hubs` that moved and, approximately, the `communities` that contain any of
        the chosen nodes or those neighbours.
        """
        rows = self._deal(state.where(chosen), left["nodes"], num_blocks, sweep)
        if not afresh:
            rows = _union_neighbours(
                rows, self._neighbours(rows, left["arcs"], state, chosen)
            )
        elif self.size > self.arcs_per_block:
            rows = rows.withColumn("lot", F.col("block"))
        return materialize_with_metrics(
            _apply_per_block(
                rows,
                num_blocks,
                partial(_move_block, self._scale, sweep, afresh),
                _SWEEP_SCHEMA,
            ),
            nodes=F.count_if("moved"),
            hubs=F.count_if(F.col("moved") & self._is_hub),
            communities=F.approx_count_distinct(F.expr(_AFFECTED_COMMUNITY_EXPR)),
        )

    def _deal(
        self, state: DataFrame, count: int, num_blocks: int, seed: int
    ) -> DataFrame:
        """Assign each node a `block` and join its adjacency list. `count` is an upper bound on the number of nodes.

        A community is split across blocks only if it would fill more than half of one.
        """
        base_block = f"pmod(coalesce(lot, xxhash64(community, {seed})), {num_blocks})"
        block_expr = (
            f"int(({base_block} + pmod(xxhash64(node, {seed}), parts)) % {num_blocks})"
        )
        nodes = state.selectExpr(
            "node",
            "community",
            "total",
            "strength",
            "degree",
            "lot",
            f"{block_expr} AS block",
        )
        return self._links.join(self._join_side(nodes, count), "node")

    def _neighbours(
        self, rows: DataFrame, arcs: int, state: DataFrame, chosen: Column
    ) -> DataFrame:
        """Look up the community of each neighbour of `rows`, once per block. The rows have at most `arcs` arcs."""
        memberships = state.select(
            "node", "community", "total", (~chosen).alias("resting")
        )
        lookup_keys = rows.selectExpr("explode(ends) AS node", "block")
        blocks_by_node = self._join_side(
            lookup_keys.groupBy("node").agg(F.collect_set("block").alias("block")), arcs
        )
        neighbours = memberships.join(blocks_by_node, "node").withColumn(
            "block", F.explode("block")
        )
        _, has_hubs = self._nodes
        if has_hubs:
            neighbours = neighbours.unionByName(
                self._condense_hubs(rows, memberships), allowMissingColumns=True
            )
        return neighbours

    def _join_side(self, table: DataFrame, rows: int) -> DataFrame:
        """Broadcast `table` if its `rows` fit in a block, to avoid shuffling the other side; else hint a merge join."""
        return (
            F.broadcast(table) if rows <= self.arcs_per_block else table.hint("merge")
        )

    def _condense_hubs(self, nodes: DataFrame, memberships: DataFrame) -> DataFrame:
        """Pre-aggregate the arc weights of the hubs in `nodes` by neighbouring community, in Spark.

        A node either stays or moves to the community with the highest gain, so its block needs only those two sums.
        """
        hubs = nodes.where(self._is_hub).selectExpr(
            "node AS hub", "community AS home", "strength", "block"
        )
        arcs = self.arcs.where("src != dst").selectExpr(
            "src AS hub", "dst AS node", "weight"
        )
        community_weights = (
            lookup_join(arcs, hubs, "hub", "inner")
            .join(memberships.hint("merge"), "node")
            .groupBy(*hubs.columns, "community", "total", "resting")
            .agg(F.sum("weight").alias("weight"))
        )
        gain = F.col("weight") - F.lit(self._scale) * F.col("strength") * F.col("total")
        best = community_weights.groupBy(
            "hub", "block", F.expr("home = community")
        ).agg(
            F.max(F.struct(gain, "community", "total", "resting", "weight")).alias(
                "link"
            )
        )
        return best.select(
            "hub",
            "block",
            "link.community",
            "link.total",
            "link.resting",
            "link.weight",
        )


def _union_neighbours(rows: DataFrame, neighbours: DataFrame) -> DataFrame:
    # Long runs of null arrays are much slower to transfer to Python than empty arrays.
    padded = neighbours.withColumns({"ends": F.array(), "weights": F.array()})
    return rows.unionByName(padded, allowMissingColumns=True)


def _apply_per_block(
    rows: DataFrame, num_blocks: int, task: Callable, schema: str
) -> DataFrame:
    return (
        rows.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(lambda table: task(table), schema)
    )


def _update_slack(swept: DataFrame, skipped: DataFrame) -> DataFrame:
    """Union the `swept` and `skipped` nodes, and subtract the slack each lost to its neighbours' moves."""
    skipped = skipped.selectExpr(
        *_MEMBER_COLUMNS, "false AS moved", "unsettled AS again"
    )
    members = (
        swept.where("community IS NOT NULL").select(skipped.columns).union(skipped)
    )
    aggregations = (F.sum(name).alias(name) for name in ("loss", "worst"))
    losses = swept.where("community IS NULL").groupBy("node").agg(*aggregations)
    remaining_slack = F.expr("slack - coalesce(if(moved, worst, loss), 0)")
    return members.join(losses, "node", "left").withColumn("slack", remaining_slack)


def _move_block(scale: float, sweep: int, afresh: bool, table: pa.Table) -> pa.Table:
    rows, arcs, ids = decode_block(table)
    block = Block(reset_to_singletons(arcs) if afresh else arcs, scale, seed=sweep)
    inactive = (
        () if afresh else rows.loc[rows["resting"].eq(True), "community"].unique()
    )
    deferred, slack = block.move_nodes(sweep % 2 == 0, inactive)
    nodes = rows[rows["own"]].set_index("node").loc[block.ids]
    members = nodes[["strength", "degree", "lot"]].assign(
        node=block.ids, community=block.communities(), slack=slack
    )
    members = members.assign(
        moved=members["community"] != nodes["community"],
        again=deferred,
        loss=0,
        worst=0,
        home=NO_ID,
    )
    if afresh:
        members["slack"] = members["slack"].clip(
            upper=compute_margin_over_masked(arcs, members["community"], scale)
        )
    if sweep and len(losses := compute_slack_losses(arcs, members["community"])):
        # Rows with a null community only pass an external node's slack loss and `home` community to the next sweep.
        losses["home"] = losses["node"].map(
            arcs.groupby("dst")["dst_community"].first()
        )
        members = pd.concat(
            [members, losses.assign(community=NO_ID, moved=False, again=False)],
            ignore_index=True,
        )
    return restore_ids(
        members.astype({"strength": "Int64", "degree": "Int64", "lot": "Int32"}), ids
    )


def _refine_block(scale: float, table: pa.Table) -> pa.Table:
    _, arcs, ids = decode_block(table)
    block = Block(restrict_to_communities(arcs), scale)
    return restore_ids(
        pd.DataFrame(
            {
                "node": block.ids,
                "community": block.communities(),
                "label": block.refine(),
            }
        ),
        ids,
    )
