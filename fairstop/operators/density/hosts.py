"""The single-linkage hierarchy as parent pointers: the site each site merges into, and at what link length.

A site's pointer depends only on its shortest unresolved link. A region can therefore resolve all but its boundary
sites, and only those are passed on to the next, larger region. Regions with too many links for one task are
skipped, and any remaining links are reduced by join-based random-mate contraction until they fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.density.regions import apply_per_region
from fairstop.operators.graph.edges import to_symmetric_arcs, relabel
from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

_POINTER_SCHEMA = "node long, host long, joins_at double, label long"


def find_merge_parents(
    links: DataFrame, region_masks: Sequence[int], links_per_task: int
) -> DataFrame:
    """Return the parent (`host`) that each `site` and its subtree merge into, and the link length (`joins_at`).

    A parent merges at a strictly greater length than its children. The root of each connected component has no row.
    """
    links, metrics = materialize_with_metrics(
        links.select("src", "dst", "meters").where("src != dst"), links=F.count("*")
    )
    masks, pointers_by_pass = list(region_masks), []
    while metrics["links"]:
        if metrics["links"] <= links_per_task:
            pointers = apply_per_region(
                links, 0, _assign_region_parents, _POINTER_SCHEMA
            )
        elif masks:
            pointers = apply_per_region(
                links,
                masks.pop(0),
                _assign_region_parents,
                _POINTER_SCHEMA,
                links_per_task,
            )
        else:
            pointers = _assign_random_mate_parents(links, len(pointers_by_pass))
        pointers_by_pass.append(pointers)
        contracted_links = relabel(links, pointers).where("src != dst")
        previous_links = links
        shortest_links = contracted_links.groupBy("src", "dst").agg(
            F.min("meters").alias("meters")
        )
        links, metrics = materialize_with_metrics(shortest_links, links=F.count("*"))
        drop_materialized(previous_links)
    non_root_pointers = (
        df.where("node != host").select("node", "host", "joins_at")
        for df in pointers_by_pass
    )
    pointers = materialize(
        reduce(
            DataFrame.union, non_root_pointers, links.toDF("site", "host", "joins_at")
        )
    )
    drop_materialized(*pointers_by_pass)
    return _skip_merged_parents(pointers)


def _assign_random_mate_parents(links: DataFrame, seed: int) -> DataFrame:
    """Hash sites into two halves, and merge each site in the first into its nearest neighbour if in the second."""
    nearest = (
        to_symmetric_arcs(links)
        .groupBy("src")
        .agg(F.expr("min(struct(meters, dst)) AS link"))
    )
    children = nearest.where(
        f"xxhash64(src, {seed}) < 0 AND xxhash64(link.dst, {seed}) >= 0"
    )
    return materialize(
        children.selectExpr(
            "src AS node",
            "link.dst AS host",
            "link.meters AS joins_at",
            "host AS label",
        )
    )


def _skip_merged_parents(pointers: DataFrame) -> DataFrame:
    """Use pointer jumping to skip parents that merge no later than their child. Each pass halves the longest chain."""
    parent_columns = {"site": "host", "host": "next_host", "joins_at": "host_ends_at"}
    while True:
        previous_pointers = pointers
        updated = lookup_join(
            pointers,
            pointers,
            "host",
            condition=F.expr("host_ends_at <= joins_at"),
            columns=parent_columns,
        )
        updated = updated.selectExpr(
            "site",
            "coalesce(next_host, host) AS host",
            "joins_at",
            "isnotnull(next_host) AS moved",
        )
        pointers, metrics = materialize_with_metrics(
            updated, skipped=F.count_if("moved")
        )
        drop_materialized(previous_pointers)
        if not metrics["skipped"]:
            return pointers.drop("moved")


def _assign_region_parents(links: pd.DataFrame, mask: int) -> pd.DataFrame:
    """Return the parent of each site in the region (itself if unresolved) and its union-find root as `label`."""
    links = links.sort_values(["meters", "src", "dst"])
    site_indices, sites = pd.factorize(pd.concat([links["src"], links["dst"]]))
    in_region = (sites.to_numpy() & mask) == links["region"].iloc[0]
    parent = list(range(len(sites)))
    joins_at = [math.inf] * len(sites)
    subtree_size = [1] * len(sites)
    min_unresolved_level = [math.inf] * len(sites)

    def find_root(site: int) -> int:
        while parent[site] != site:
            site = parent[site]
        return site

    for src, dst, level in zip(
        *site_indices.reshape(2, -1).tolist(), links["meters"].tolist()
    ):
        a, b = find_root(src), find_root(dst)
        if a == b:
            continue
        mergeable = [
            site
            for site in (a, b)
            if in_region[a] and in_region[b] and level <= min_unresolved_level[site]
        ]
        if mergeable:
            child = min(mergeable, key=subtree_size.__getitem__)
            new_root = b if child == a else a
            parent[child], joins_at[child] = new_root, level
            subtree_size[new_root] += subtree_size[child]
            min_unresolved_level[new_root] = min(
                min_unresolved_level[a], min_unresolved_level[b]
            )
        else:
            min_unresolved_level[a], min_unresolved_level[b] = min(
                min_unresolved_level[a], level
            ), min(min_unresolved_level[b], level)
    labels = sites[[find_root(site) for site in range(len(sites))]]
    return pd.DataFrame(
        {"node": sites, "host": sites[parent], "joins_at": joins_at, "label": labels}
    )[in_region]
