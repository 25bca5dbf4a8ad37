"""Multi-source shortest paths on a spatially partitioned graph.

Nodes are partitioned into tiles. In each iteration, every tile that received a shorter candidate distance for one
of its nodes runs Dijkstra's algorithm on its local arcs and sends candidates to adjacent tiles. The iteration count
therefore depends on how many tiles a path crosses, not how many arcs. Sources are hashed into batches, and the
distance labels of a batch with no pending candidates in a tile are not shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import shuffle_partitions, materialize_lookup
from fairstop.sources.scratch import drop_materialized, materialize_with_metrics

_LABEL_SCHEMA = "tile long, node long, source string, length double, longest double, offered boolean"
_ARC_COLUMNS = ["tile", "src", "dst", "length", "dst_tile"]
_SOURCE_BATCHES = 32


def shortest_paths(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the shortest path `length` from each `source` to every reachable `node`.

    `arcs` must be materialized and have `src`, `dst`, a positive `length`, and the `tile` and `dst_tile` of the two
    endpoints. Each row of `seeds` gives a `source` a start `node`, its `tile` and an initial `length`. `longest` is
    the distance cutoff; it must be the same for all seeds of a source and may be infinite.
    """
    initial_labels = seeds.groupBy("tile", "node", "source", "longest").agg(
        F.min("length").alias("length")
    )
    labels, metrics = materialize_with_metrics(
        initial_labels.withColumn("offered", F.lit(True)), offers=F.count("*")
    )
    while metrics["offers"]:
        batched = labels.withColumn(
            "batch", F.pmod(F.xxhash64("source"), F.lit(_SOURCE_BATCHES))
        )
        active_batches = materialize_lookup(
            batched.where("offered").select("tile", "batch").distinct()
        )
        active, inactive = (
            lookup_join(batched, active_batches, active_batches.columns, how).drop(
                "batch"
            )
            for how in ("left_semi", "left_anti")
        )
        # Tiles are small but CPU-intensive, so fix the partition count to stop AQE from coalescing by size.
        labels_by_tile, arcs_by_tile = (
            df.repartition(shuffle_partitions(arcs), "tile").groupBy("tile")
            for df in (
                active,
                lookup_join(
                    arcs.select(_ARC_COLUMNS), active_batches, "tile", "left_semi"
                ),
            )
        )
        previous_labels = labels
        relaxed = labels_by_tile.cogroup(arcs_by_tile).applyInPandas(
            _relax_tile, _LABEL_SCHEMA
        )
        labels, metrics = materialize_with_metrics(
            relaxed.unionByName(inactive), offers=F.count_if("offered")
        )
        drop_materialized(previous_labels, active_batches)
    return labels.select("node", "source", "length")


def _relax_tile(key: tuple, labels: pd.DataFrame, arcs: pd.DataFrame) -> pd.DataFrame:
    """Apply a tile's pending candidates and return its updated labels, plus new candidates for other tiles."""
    labels = labels[labels["length"] <= labels["longest"]]
    # Keep a candidate only if it is strictly shorter than the known distance.
    labels = labels.sort_values(["length", "offered"]).drop_duplicates(
        ["node", "source"]
    )
    is_active = labels["source"].isin(labels.loc[labels["offered"], "source"])
    if not is_active.any():
        return labels
    (tile,), adjacency, distances, queues = (
        key,
        defaultdict(list),
        defaultdict(dict),
        defaultdict(list),
    )
    for src, dst, length in _rows(arcs, "src", "dst", "length"):
        adjacency[src].append((dst, length))
    for source, node, length, is_candidate in _rows(
        labels[is_active], "source", "node", "length", "offered"
    ):
        distances[source][node] = length
        if is_candidate:
            queues[source].append((length, node))
    sources = labels.loc[is_active, ["source", "longest"]].drop_duplicates("source")
    results = [
        _run_dijkstra(adjacency, distances[name], queues[name], cutoff)
        for name, cutoff in _rows(sources, *sources)
    ]
    updated = sources.loc[sources.index.repeat(list(map(len, results)))].reset_index(
        drop=True
    )
    nodes = list(chain.from_iterable(results))
    tile_by_node = dict(_rows(arcs, "dst", "dst_tile"))
    lengths = list(chain.from_iterable(map(dict.values, results)))
    updated = updated.assign(
        node=nodes,
        length=lengths,
        tile=[tile_by_node.get(node, tile) for node in nodes],
    )
    return pd.concat(
        [updated.assign(offered=updated["tile"] != tile), labels[~is_active]],
        ignore_index=True,
    )


def _run_dijkstra(
    adjacency: dict[int, list], distances: dict[int, float], queue: list, cutoff: float
) -> dict[int, float]:
    """Update and return one source's `distances`, searching from the (length, node) pairs in `queue`."""
    heapq.heapify(queue)
    while queue:
        length, node = heapq.heappop(queue)
        if length > distances[node]:
            continue
        for neighbour, arc_length in adjacency.get(node, ()):
            new_length = length + arc_length
            if new_length <= cutoff and (
                neighbour not in distances or new_length < distances[neighbour]
            ):
                distances[neighbour] = new_length
                heapq.heappush(queue, (new_length, neighbour))
    return distances


def _rows(pdf: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    return zip(*(pdf[name].tolist() for name in columns))
