"""HDBSCAN (Campello, Moulavi and Sander 2013) with excess-of-mass selection, computed tile by tile.

1. Points with the same coordinates are aggregated into a weighted *site*.
2. Each map tile, padded with a margin, computes its part of the mutual-reachability spanning forest. Oversized
   tiles are split (see `tiles`).
3. The cluster hierarchy is built over that forest in progressively larger regions (see `hierarchy`).

Coordinates are rounded to seven decimals, about 1 cm. Distances below 1 m are clamped to 1 m.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.functions.geometry import METERS_PER_DEGREE
from fairstop.operators.density.forest import LINK_SCHEMA, compute_tile_links
from fairstop.operators.density.hierarchy import LINKS_PER_TASK, select_clusters
from fairstop.operators.density.merging import NOISE
from fairstop.operators.density.tiles import (
    CARTESIAN_EXPRS,
    SITES_PER_TILE,
    assign_tiles,
)
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import shuffle_partitions
from fairstop.sources.scratch import drop_materialized, materialize

# A site's id packs its latitude (high 32 bits) and longitude (low 32 bits).
_STEPS_PER_DEGREE = 10_000_000
_TILE_SIZE_MULTIPLIER = 12


def hdbscan(
    points: DataFrame,
    min_samples: int,
    min_cluster_size: int,
    max_meters: float,
    links_per_task: int = LINKS_PER_TASK,
    sites_per_tile: int = SITES_PER_TILE,
) -> DataFrame:
    """Add `cluster_id` (-1 for noise) to `points`, which must have a valid `latitude` and `longitude`.

    `min_samples` includes the point itself. The hierarchy is cut at a mutual reachability of `max_meters`: each
    large enough connected component at that level is a root, and is a cluster only if it never splits into clusters.
    `links_per_task` and `sites_per_tile` limit the work per task and do not affect the result.
    """
    lat_index, lon_index = (
        f"floor(({axis}) * {_STEPS_PER_DEGREE} + 0.5D)"
        for axis in ("latitude + 90", "longitude + 180")
    )
    points_with_site = points.withColumn(
        "site", F.expr(f"shiftleft({lat_index}, 32) + {lon_index}")
    )
    sites = materialize(
        points_with_site.groupBy("site").agg(F.count("*").alias("size"))
    )
    tile_meters = _TILE_SIZE_MULTIPLIER * max_meters
    tiles = assign_tiles(
        _with_coordinates(sites), tile_meters, min_samples, max_meters, sites_per_tile
    )
    # Coordinates can be decoded from the site id, so avoid writing or shuffling them.
    tiles = tiles.select("tile", "site", "size", "own", "longest")
    # Tiles are small but CPU-intensive, so fix the partition count to stop AQE from coalescing them by size.
    repartitioned = tiles.repartition(shuffle_partitions(sites), "tile")
    by_tile = (
        _with_coordinates(repartitioned)
        .selectExpr(*tiles.columns, *CARTESIAN_EXPRS)
        .groupBy("tile")
    )
    links = by_tile.applyInPandas(
        lambda tile: compute_tile_links(
            tile, min_samples, min_cluster_size, max_meters
        ),
        LINK_SCHEMA,
    )
    tile_bits = math.ceil(
        math.log2(tile_meters / METERS_PER_DEGREE * _STEPS_PER_DEGREE)
    )
    region_masks = [_region_mask(bits) for bits in range(tile_bits, 32, 3)]
    subregion_masks = [_region_mask(bits) for bits in (tile_bits - 8, tile_bits - 4)]
    clusters = select_clusters(
        links, region_masks, min_cluster_size, links_per_task, subregion_masks
    )
    drop_materialized(sites)
    labelled = lookup_join(
        points_with_site, clusters.where(F.col("cluster_id") != NOISE), "site"
    )
    return labelled.select(
        *points.columns, F.coalesce("cluster_id", F.lit(NOISE)).alias("cluster_id")
    )


def _with_coordinates(sites: DataFrame) -> DataFrame:
    return sites.selectExpr(
        "*",
        f"(site >> 32) / {_STEPS_PER_DEGREE} - 90 AS latitude",
        f"(site & {2**32 - 1}) / {_STEPS_PER_DEGREE} - 180 AS longitude",
    )


def _region_mask(bits: int) -> int:
    """Return a bitmask that maps a site id to its region id by clearing the low `bits` of both coordinates."""
    axis_mask = (2**32 - 1) >> bits << bits
    return (axis_mask << 32 | axis_mask) & (2**63 - 1)
