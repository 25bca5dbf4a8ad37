"""Single-linkage clustering and excess-of-mass selection over a distributed spanning forest.

Links are merged in ascending order of length within each map region. A group stops growing at the first link
that leaves its region, so every merge also occurs in the global hierarchy. Each group is then summarized by four
values (see `merging`), and the unresolved links are passed on to larger regions. Once a region exceeds the
per-task link limit, the remainder is processed with joins and running totals instead (see `branches`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.operators.density.branches import resolve_branches
from fairstop.operators.density.merging import (
    LINK_ENDPOINTS,
    NOISE,
    OUTCOME_SCHEMA,
    STATE_FIELDS,
    merge_region,
)
from fairstop.operators.density.regions import find_oversized_regions, apply_per_region
from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import drop_materialized, materialize_with_metrics

LINKS_PER_TASK = 500_000


def select_clusters(
    links: DataFrame,
    region_masks: Sequence[int],
    min_size: int,
    links_per_task: int,
    subregion_masks: Sequence[int] = (),
) -> DataFrame:
    """Return the `cluster_id` of every linked `site`, processing at most `links_per_task` links per task.

    `region_masks` are ordered from fine to coarse. `subregion_masks` are finer still and subdivide oversized regions.
    """
    initial_state = {
        f"{endpoint}_{name}": F.lit(0.0)
        for endpoint in LINK_ENDPOINTS
        for name in ("stability", "inherited")
    }
    links, metrics = materialize_with_metrics(
        links.withColumns(initial_state), links=F.count("*")
    )
    masks, pass_outcomes = [*region_masks, 0], []
    while True:
        if (
            metrics["links"] > links_per_task
            and not find_oversized_regions(links, masks[0], links_per_task).isEmpty()
        ):
            pass_outcomes.append(
                resolve_branches(
                    links, [*subregion_masks, *region_masks], min_size, links_per_task
                )
            )
            break
        pass_outcomes.append(
            apply_per_region(
                links,
                masks.pop(0),
                partial(merge_region, min_size=min_size),
                OUTCOME_SCHEMA,
            )
        )
        if not masks:
            break
        previous_links = links
        links, metrics = materialize_with_metrics(
            _contract_links(previous_links, pass_outcomes[-1]), links=F.count("*")
        )
        drop_materialized(previous_links)
        if metrics["links"] <= links_per_task:
            masks = [0]
    # A point that joins at the same level at which a cluster closes is not a member of that cluster.
    cluster = f"""CASE WHEN size >= {min_size} AND inherited = 0 THEN label
                       WHEN closed_at > joined_at THEN cluster
                       ELSE {NOISE} END"""
    return _resolve_final_outcomes(pass_outcomes).selectExpr(
        "site", f"{cluster} AS cluster_id"
    )


def _contract_links(links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Replace each endpoint with its group, keeping only the links between different groups.

    All links of an endpoint fit in one task in the previous pass, so the join has no hot keys.
    """
    links = links.select(*LINK_ENDPOINTS, "meters")
    for endpoint in LINK_ENDPOINTS:
        column_mapping = {
            "site": endpoint,
            "label": "label",
            **{name: f"{endpoint}_{name}" for name in STATE_FIELDS},
        }
        links = lookup_join(
            links, outcomes, endpoint, "inner", columns=column_mapping, even=True
        )
        links = links.drop(endpoint).withColumnRenamed("label", endpoint)
    return links.filter("src != dst")


def _resolve_final_outcomes(pass_outcomes: Sequence[DataFrame]) -> DataFrame:
    """Combine the per-pass outcomes of each site, joining backwards from the last (smallest) pass."""
    resolved = pass_outcomes[-1]
    for earlier in reversed(pass_outcomes[:-1]):
        later = resolved.selectExpr("site AS label", "struct(*) AS later")
        resolved = lookup_join(earlier, later, "label").selectExpr(
            "site",
            f"if(later.cluster != {NOISE}, later.cluster, cluster) AS cluster",
            "greatest(later.closed_at, closed_at) AS closed_at",
            "greatest(later.joined_at, joined_at) AS joined_at",
            *(
                f"coalesce(later.{name}, {name}) AS {name}"
                for name in ("label", "size", "inherited")
            ),
        )
    return resolved
