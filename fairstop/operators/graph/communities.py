"""Louvain (Blondel et al. 2008) and Leiden (Traag, Waltman and van Eck 2019) on a partitioned graph.

Both alternate between local moving and graph contraction (see `levels`). Leiden also refines the communities into
connected subcommunities and contracts those. Local moving runs to convergence at every level.
Once the contracted graph fits in one block, a single task runs the remaining levels with the same algorithm.

Concurrent moves in different blocks cause errors at block boundaries, and contraction makes those permanent.
The graph is therefore pre-partitioned by a fast heavy-edge coarsening, used only to assign nodes to blocks.
The search restarts from singletons in these blocks, which have a small edge cut, and approximates a sequential run.
Later sweeps and levels keep these blocks co-located, so only their boundaries need more than one sweep.
Like the node order in a sequential run, the block size determines which of many good solutions is found.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.graph.edges import to_symmetric_arcs, resolve_labels
from fairstop.operators.graph.levels import Level
from fairstop.sources.scratch import materialize_with_metrics

ARCS_PER_BLOCK = 200_000
# Communities grow with the graph. Pre-partitioning groups must fit in a block, so size them for this many blocks.
_COARSE_BLOCKS = 16
# A pre-partitioning group stops joining others once it reaches this fraction of a block's weight.
_FULL_GROUP_FRACTION = 1 / 8


@dataclass(frozen=True)
class CommunitySearch:
    """The state of a graph after first-level local moving, shared by Louvain and Leiden.

    Results do not depend on the order or the partitioning of the edges.
    """

    level: Level
    members: DataFrame

    @classmethod
    def start(
        cls,
        edges: DataFrame,
        resolution: float = 1.0,
        arcs_per_block: int = ARCS_PER_BLOCK,
    ) -> CommunitySearch:
        """Run the first level on distinct `edges` with string node ids and positive integer weights."""
        arcs = to_symmetric_arcs(
            edges.selectExpr("src", "dst", "bigint(weight) AS weight")
        )
        arcs, metrics = materialize_with_metrics(
            arcs, size=F.count("*"), strength=F.sum("weight")
        )
        level = Level(
            arcs, metrics["size"], metrics["strength"] or 1, resolution, arcs_per_block
        )
        return cls(
            level,
            level.move(
                _partition_graph(level).withColumnRenamed("label", "community"),
                afresh=True,
            ),
        )

    def louvain(self) -> DataFrame:
        """Return high-modularity communities as one `label` per `node`."""
        return _coarsen_until_stable(
            self.level, self.members, self._move, self.level.resolution, refine=False
        )

    def leiden(self) -> DataFrame:
        """Return communities like `louvain`, but guarantee that each is internally connected."""
        return _coarsen_until_stable(
            self.level, self.members, self._move, self.level.resolution, refine=True
        )

    def _move(self, level: Level, start: DataFrame | None) -> DataFrame:
        """Run local moving on a contracted level. Each node reuses a first-level node's id and inherits its `lot`."""
        return level.move(start, lots=self.members.select("node", "lot"))


def _partition_graph(level: Level) -> DataFrame:
    """Return one `label` per `node`, shared by nodes that should be co-located in one block."""
    num_blocks = max(1.0, level.size / level.arcs_per_block)
    cap = _FULL_GROUP_FRACTION * level.strength / num_blocks
    resolution = level.resolution * max(1.0, num_blocks / _COARSE_BLOCKS)
    groups = level.gather(cap) if num_blocks > 1 else level.sweep_once(None)
    return _coarsen_until_stable(
        level, groups, lambda coarser, _: coarser.gather(cap), resolution, refine=False
    )


def _coarsen_until_stable(
    level: Level, members: DataFrame, move: Callable, resolution: float, refine: bool
) -> DataFrame:
    """Contract `level` by the communities in `members`, then alternate moving and contracting until nothing merges."""
    mappings, start = [], None
    while True:
        groups = (
            level.refine(members)
            if refine
            else members.selectExpr("node", "community AS label")
        )
        mappings.append(groups)
        size_before = level.size
        level = replace(level.contract(groups), resolution=resolution)
        shrank = level.size < size_before
        if not shrank and start is None:
            return resolve_labels(mappings)
        # In Leiden, each subcommunity starts the next level in its parent community.
        start = (
            groups.filter("node = label").select("node", "community")
            if refine and shrank
            else None
        )
        if level.size <= level.arcs_per_block:
            return resolve_labels([*mappings, level.finish(start, refine)])
        members = move(level, start)
