"""In-memory community detection steps that one task runs on one bounded block of nodes.

A block is given as the outgoing arcs of its nodes: `src`, `dst`, `weight`, the `strength` of `src`, and for both
endpoints their `_community` and its `_total` strength. Endpoints outside the block keep their community. `scale` is
the resolution divided by the total strength of the whole graph.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The gain of a move must exceed floating-point rounding error.
_EPSILON = 1e-12
NO_ID = -1
_ID_COLUMNS = ("node", "community", "hub", "label", "home")


class Block:
    """Adjacency lists of a block, indexed in an order that depends only on the node ids and the seed."""

    def __init__(self, arcs: pd.DataFrame, scale: float, seed: int = 0):
        nodes = (
            arcs.drop_duplicates("src")
            .sort_values("src")
            .sample(frac=1, random_state=seed)
        )
        totals = pd.concat(
            [
                nodes.set_index("src_community")["src_total"],
                arcs.set_index("dst_community")["dst_total"],
            ]
        )
        totals = totals[~totals.index.duplicated()].sort_index()
        self.scale = scale
        self.ids = pd.Index(nodes["src"])
        self.names = totals.index
        self.strength = nodes["strength"].tolist()
        self.total = totals.tolist()
        # External endpoints collapse into one fixed virtual node per community, indexed after the real nodes.
        self.community = [
            *self.names.get_indexer(nodes["src_community"]).tolist(),
            *range(len(totals)),
        ]
        local_idx = self.ids.get_indexer(arcs["dst"])
        dst_idx = np.where(
            local_idx >= 0,
            local_idx,
            len(nodes) + self.names.get_indexer(arcs["dst_community"]),
        )
        weights = (
            arcs["weight"].groupby([self.ids.get_indexer(arcs["src"]), dst_idx]).sum()
        )
        src_idx, dst_idx = (
            weights.index.get_level_values(level).to_numpy() for level in (0, 1)
        )
        non_loop = src_idx != dst_idx
        offsets = np.searchsorted(src_idx[non_loop], np.arange(len(nodes) + 1)).tolist()
        adjacency = list(
            zip(dst_idx[non_loop].tolist(), weights.to_numpy()[non_loop].tolist())
        )
        self.links = [adjacency[start:stop] for start, stop in pairwise(offsets)]

    def communities(self) -> pd.Index:
        """Return the community of each node in `ids`."""
        return self.names[self.community[: len(self.ids)]]

    def move_nodes(
        self, toward_larger: bool = True, inactive: Collection = ()
    ) -> tuple[list[bool], list[float]]:
        """Greedily move nodes to the neighbouring community with the highest modularity gain until convergence.

        Other blocks move their nodes concurrently. To stop two nodes from swapping indefinitely, moves into another
        block's community are allowed in one direction only: to larger communities, or to smaller ones. The `inactive`
        communities belong to no block and are always allowed. Returns, per node, whether this rule deferred its best
        move, and its slack: the margin in weight by which its community beats every other, adjacent or not.
        """
        community = self.community
        total = self.total
        size = len(self.ids)
        allowed = {*community[:size], *self.names.get_indexer(list(inactive)).tolist()}
        initial = community[:size]
        deferred, slack = [False] * size, [0.0] * size
        rank = np.argsort(np.argsort(total, kind="stable")).tolist()
        queue = deque(range(size))
        queued = [True] * len(community)
        while queue:
            node = queue.popleft()
            queued[node] = False
            current = community[node]
            strength = self.strength[node]
            weight_to = {current: _EPSILON * strength}
            for neighbour, weight in self.links[node]:
                candidate = community[neighbour]
                weight_to[candidate] = weight_to.get(candidate, 0.0) + weight
            total[current] -= strength
            penalty = self.scale * strength
            best = current
            best_gain = weight_to.pop(current) - penalty * total[current]
            alt_gain = -math.inf
            for candidate, weight in weight_to.items():
                gain = weight - penalty * total[candidate]
                if gain > best_gain and (
                    candidate in allowed
                    or (rank[candidate] > rank[initial[node]]) == toward_larger
                ):
                    best, best_gain, gain = candidate, gain, best_gain
                if gain > alt_gain:
                    alt_gain = gain
            deferred[node], slack[node] = alt_gain > best_gain, max(
                best_gain - max(alt_gain, 0.0), 0.0
            )
            total[best] += strength
            if best != current:
                community[node] = best
                for neighbour, _ in self.links[node]:
                    if not queued[neighbour] and community[neighbour] != best:
                        queued[neighbour] = True
                        queue.append(neighbour)
        return deferred, slack

    def refine(self) -> pd.Index:
        """Run Leiden refinement: merge well-connected singletons into subcommunities within each community.

        A node only joins a subcommunity it has an edge to, so every subcommunity is connected. Returns each node's
        subcommunity, labelled with the id of one of its members.
        """
        community, size = self.community, len(self.ids)
        subcommunity = list(range(size))
        sub_strength = list(self.strength)
        is_singleton = [True] * size
        cut = [
            sum(w for dst, w in self.links[node] if community[dst] == community[node])
            for node in subcommunity
        ]

        def is_well_connected(sub: int) -> bool:
            remaining_strength = self.total[community[sub]] - sub_strength[sub]
            return cut[sub] >= self.scale * sub_strength[sub] * remaining_strength

        for node in range(size):
            if not (is_singleton[node] and is_well_connected(node)):
                continue
            weight_to = defaultdict(float)
            for neighbour, weight in self.links[node]:
                if neighbour < size and community[neighbour] == community[node]:
                    weight_to[subcommunity[neighbour]] += weight
            penalty = self.scale * self.strength[node]
            gains = (
                (w - penalty * sub_strength[sub], sub)
                for sub, w in weight_to.items()
                if is_well_connected(sub)
            )
            gain, best = max(gains, default=(-1, node))
            if gain >= 0:
                subcommunity[node], is_singleton[best] = best, False
                sub_strength[best] += self.strength[node]
                cut[best] += cut[node] - 2 * weight_to[best]
        return self.ids[subcommunity]


def decode_block(table: pa.Table) -> tuple[pd.DataFrame, pd.DataFrame, pa.Array]:
    """Return a block's rows, arcs and sorted ids. Ids in the rows and arcs are encoded as indices into the sorted ids.

    Every row has a `community` and its `total`. A row with `ends` and `weights` is a `node` of the block and is
    flagged as `own`. A row without them gives the community of a neighbour. A row without a node holds the summed
    `weight` from a `hub` to that community.
    """
    id_arrays = {
        name: table[name] for name in _ID_COLUMNS if name in table.column_names
    }
    id_arrays["dst"] = pc.list_flatten(table["ends"])
    encoded = pa.concat_arrays(
        [array.combine_chunks() for array in id_arrays.values()]
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    all_codes = np.append(np.argsort(order.to_numpy()), NO_ID)[
        encoded.indices.fill_null(-1).to_numpy()
    ]
    codes = dict(
        zip(id_arrays, np.split(all_codes, len(table) * np.arange(1, len(id_arrays))))
    )
    dst = codes.pop("dst")
    counts = pc.list_value_length(table["ends"]).fill_null(0).to_numpy()
    rows = (
        table.drop_columns([*codes, "ends", "weights"])
        .to_pandas()
        .assign(**codes, own=counts > 0)
    )

    src_columns = {
        "src": "node",
        "src_community": "community",
        "src_total": "total",
        "strength": "strength",
    }
    nodes = (
        rows.loc[rows["own"], list(src_columns.values())]
        .astype("int64")
        .set_axis(list(src_columns), axis=1)
    )
    neighbours = rows[~rows["own"]].rename(
        columns={"node": "dst", "community": "dst_community", "total": "dst_total"}
    )
    arcs = nodes.take(np.repeat(np.arange(len(nodes)), counts[counts > 0]))
    arcs = arcs.assign(dst=dst, weight=pc.list_flatten(table["weights"]).to_numpy())
    dst_columns = ["dst", "dst_community", "dst_total"]
    arcs = arcs.merge(neighbours[dst_columns], "left", "dst")
    if "hub" in rows:
        hub_arcs = (
            neighbours[["hub", "weight", *dst_columns]]
            .rename(columns={"hub": "src"})
            .merge(nodes, on="src")
        )
        arcs = pd.concat(
            [arcs, hub_arcs.astype({"weight": "int64"})], ignore_index=True
        )
    return rows, arcs, encoded.dictionary.take(order)


def restore_ids(df: pd.DataFrame, ids: pa.Array) -> pa.Table:
    """Convert `df` to Arrow, mapping the integer codes from `decode_block` back to the string `ids`."""
    columns = {name: pa.array(values) for name, values in df.items()}
    for name in df.columns.intersection(_ID_COLUMNS):
        codes = df[name].to_numpy("int64")
        columns[name] = ids.take(pa.array(codes, mask=codes == NO_ID))
    return pa.table(columns)


def compute_slack_losses(arcs: pd.DataFrame, community: pd.Series) -> pd.DataFrame:
    """Return an upper bound on the slack each external `node` loses when the block's nodes move to `community`.

    A neighbour that joins a competing community costs its arc weight, or twice that if it left the node's own.
    This is the `loss` of a node that stayed. For a node that moved concurrently, only the `worst` case is safe.
    """
    arcs = arcs[arcs["dst"] != NO_ID].assign(to=lambda df: df["src"].map(community))
    boundary = arcs[
        (arcs["to"] != arcs["src_community"]) & ~arcs["dst"].isin(community.index)
    ]
    competes = boundary["to"] != boundary["dst_community"]
    left = boundary["src_community"] == boundary["dst_community"]
    losses = {
        "node": boundary["dst"],
        "loss": boundary["weight"] * competes * (1 + left),
        "worst": 2 * boundary["weight"],
    }
    return pd.DataFrame(losses).groupby("node", as_index=False).sum()


def reset_to_singletons(arcs: pd.DataFrame) -> pd.DataFrame:
    """Put each node in its own community, and mask arcs to other blocks, which are being reset concurrently."""
    strength = arcs.groupby("src")["strength"].first()
    dst = arcs["dst"].where(arcs["dst"].isin(strength.index), arcs["src"])
    singleton_columns = {
        "src_community": arcs["src"],
        "src_total": arcs["strength"],
        "dst_total": dst.map(strength),
    }
    return arcs.assign(dst=dst, dst_community=dst, **singleton_columns)


def compute_margin_over_masked(
    arcs: pd.DataFrame, community: pd.Series, scale: float
) -> pd.Series:
    """Return a lower bound on the margin of each node's new `community` over those masked by `reset_to_singletons`.

    In the worst case, all masked neighbours belong to a single community.
    """
    src_community = arcs["src"].map(community)
    dst_community = arcs["dst"].map(community)
    sign = ((src_community == dst_community) & (arcs["src"] != arcs["dst"])).astype(
        "int64"
    ) - dst_community.isna()
    strength = arcs.groupby("src")["strength"].first()
    peer_strength = strength.groupby(community).transform("sum") - strength
    return (
        (arcs["weight"] * sign).groupby(arcs["src"]).sum()
        - scale * strength * peer_strength
    ).loc[community.index]


def restrict_to_communities(arcs: pd.DataFrame) -> pd.DataFrame:
    """Mask arcs between communities as self-loops. An endpoint with an unknown community belongs to another one."""
    community = (
        arcs["dst"]
        .map(arcs.groupby("src")["src_community"].first())
        .fillna(arcs["dst_community"])
    )
    dst = arcs["dst"].where(community == arcs["src_community"], arcs["src"])
    return arcs.assign(
        dst=dst, dst_community=arcs["src_community"], dst_total=arcs["src_total"]
    )


def finish_levels(arcs: pd.DataFrame, scale: float, refine: bool) -> pd.DataFrame:
    """Run the remaining levels on a contracted graph that fits in one block, and return each `node`'s `label`."""
    community = arcs.groupby("src")["src_community"].first()
    label = community.index.to_series()
    arcs = arcs[["src", "dst", "weight"]]
    while True:
        strength = arcs.groupby("src")["weight"].sum()
        total = strength.groupby(community).transform("sum")
        endpoint_columns = {
            f"{endpoint}_community": arcs[endpoint].map(community)
            for endpoint in ("src", "dst")
        }
        endpoint_columns |= {
            f"{endpoint}_total": arcs[endpoint].map(total)
            for endpoint in ("src", "dst")
        }
        block = Block(
            arcs.assign(strength=arcs["src"].map(strength), **endpoint_columns), scale
        )
        block.move_nodes()
        new_community = pd.Series(block.communities(), block.ids)
        group = pd.Series(block.refine(), block.ids) if refine else new_community
        if not group.is_unique:
            label, community = label.map(group), new_community.groupby(group).first()
            arcs = (
                arcs.groupby([arcs["src"].map(group), arcs["dst"].map(group)])["weight"]
                .sum()
                .reset_index()
            )
        elif not community.is_unique:
            community = block.ids.to_series()
        else:
            return pd.DataFrame({"node": label.index, "label": label.to_numpy()})
