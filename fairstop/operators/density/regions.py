"""Partition links by map region. A site belongs to region `site & mask`; mask 0 covers the whole map."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import shuffle_partitions
from fairstop.sources.scratch import materialize


def with_region(links: DataFrame, mask: int) -> DataFrame:
    """Explode each link into one row per distinct `region` of its endpoints."""
    return links.selectExpr(
        "*", f"explode(array_distinct(array(src & {mask}, dst & {mask}))) AS region"
    )


def find_oversized_regions(links: DataFrame, mask: int, max_links: int) -> DataFrame:
    """Return the regions that have more than `max_links` links."""
    return (
        with_region(links, mask)
        .groupBy("region")
        .count()
        .where(f"count > {max_links}")
        .select("region")
    )


def apply_per_region(
    links: DataFrame,
    mask: int,
    func: Callable[[pd.DataFrame, int], pd.DataFrame],
    schema: str,
    max_links: int | None = None,
) -> DataFrame:
    """Apply `func(region_links, mask)` per region and materialize the result. Skip regions over `max_links`, if set."""
    links_with_region = with_region(links, mask)
    if max_links is not None:
        links_with_region = lookup_join(
            links_with_region,
            find_oversized_regions(links, mask, max_links),
            "region",
            "left_anti",
        )
    by_region = links_with_region.repartition(
        shuffle_partitions(links), "region"
    ).groupBy("region")
    return materialize(
        by_region.applyInPandas(lambda region_links: func(region_links, mask), schema)
    )
