"""Partition sites into tiles of bounded size, each with a halo of the nearby sites that its owned sites may depend on.

A tile is split until it owns few enough sites. Splitting alone would not shrink it, since any site within
`2 * max_meters` might be needed. However, a site in a dense area only affects its close surroundings. On a grid with
cell size `s`, call a cell *dense* if it holds at least `min_samples` points. If the 7 x 7 cells around a site are
dense, then anything outside them has `min_samples` points that are closer than the site and connected to it by
shorter links. The site is therefore neither a nearest neighbour nor a forest neighbour of anything further than `4 s`
along either axis. Only the boundary of a dense area, which grows with the square root of its size, is replicated to
every tile in range.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.functions.geometry import EARTH_RADIUS_METERS, METERS_PER_DEGREE
from fairstop.functions.grid import POINT_BOUNDS, Grid
from fairstop.operators.density.forest import MIN_DISTANCE_METERS
from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import materialize, materialize_with_metrics

SITES_PER_TILE = 100_000
CARTESIAN_EXPRS = (
    f"{EARTH_RADIUS_METERS}D * cos(radians(latitude)) * cos(radians(longitude)) AS x",
    f"{EARTH_RADIUS_METERS}D * cos(radians(latitude)) * sin(radians(longitude)) AS y",
    f"{EARTH_RADIUS_METERS}D * sin(radians(latitude)) AS z",
)
_AXES = ("x", "y", "z")
_FINEST_CELL_METERS = 0.25
_SPLITS_PER_AXIS = 3
# Upper bounds on the link length and core distance of a site surrounded by dense cells, in cell widths (rounded up).
_LINK_CELLS, _CORE_CELLS = 6, 1.5


def assign_tiles(
    sites: DataFrame,
    tile_meters: float,
    min_samples: int,
    max_meters: float,
    max_sites: int,
) -> DataFrame:
    """Assign each site to one owning `tile` (flagged by `own`) and replicate it to every other tile that needs it.

    No tile owns more than `max_sites` sites. A link that exceeds either endpoint's `longest` is not in the forest.
    """
    grid = Grid(tile_meters)
    # A tile needs the core distances of sites within `max_meters` of its owned sites, so the margin is twice that.
    replicas = grid.explode_cells(
        grid.with_cell(sites, ["home_y", "home_x"]), 2 * max_meters, POINT_BOUNDS
    ).selectExpr(
        "xxhash64(cell_y, cell_x) AS tile",
        "site",
        "size",
        "cell_y = home_y AND cell_x = home_x AS own",
        *CARTESIAN_EXPRS,
    )
    owned_sites = grid.with_cell(sites).withColumn(
        "tile", F.xxhash64("cell_y", "cell_x")
    )
    oversized_tiles = _find_oversized_tiles(owned_sites, max_sites)
    if oversized_tiles.isEmpty():
        return replicas.withColumn("longest", F.lit(float(max_meters)))
    radii = _compute_dense_site_radii(
        lookup_join(owned_sites, oversized_tiles, "tile", "left_semi"),
        min_samples,
        max_meters,
    )
    replicas = replicas.join(radii, "site", "left").fillna(
        {"longest": max_meters, "margin": 2 * max_meters}
    )
    # Even tiles that are not split must prune the halo sites replicated from dense neighbouring tiles.
    replicas = _split_tiles(replicas, EARTH_RADIUS_METERS)
    finalized_tiles = []
    cube_meters = tile_meters
    while True:
        replicas = materialize(replicas)
        oversized_tiles, metrics = materialize_with_metrics(
            _find_oversized_tiles(replicas.filter("own"), max_sites), tiles=F.count("*")
        )
        finalized_tiles.append(
            lookup_join(replicas, oversized_tiles, "tile", "left_anti")
        )
        if not metrics["tiles"]:
            return reduce(DataFrame.unionByName, finalized_tiles)
        cube_meters /= _SPLITS_PER_AXIS
        replicas = _split_tiles(
            lookup_join(replicas, oversized_tiles, "tile", "left_semi"), cube_meters
        )


def _find_oversized_tiles(owned_sites: DataFrame, max_sites: int) -> DataFrame:
    return (
        owned_sites.groupBy("tile")
        .count()
        .filter(F.col("count") > max_sites)
        .select("tile")
    )


def _split_tiles(replicas: DataFrame, cube_meters: float) -> DataFrame:
    """Split tiles into cubes, replicating each site to those whose owned sites' bounding box is within its margin."""
    sites_with_cube = replicas.withColumn(
        "home",
        F.xxhash64("tile", *(F.floor(F.col(axis) / cube_meters) for axis in _AXES)),
    )
    extents = (
        agg_func(axis).alias(f"{agg_func.__name__}_{axis}")
        for axis in _AXES
        for agg_func in (F.min, F.max)
    )
    cubes = (
        sites_with_cube.filter("own")
        .groupBy("tile", F.col("home").alias("cube"))
        .agg(*extents)
    )
    squared_distance = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in _AXES
    )
    assigned = lookup_join(
        sites_with_cube,
        cubes,
        "tile",
        "inner",
        F.expr(f"{squared_distance} <= margin * margin"),
        fans_out=True,
    )
    return assigned.withColumns(
        {"tile": F.col("cube"), "own": F.expr("own AND home = cube")}
    ).select(replicas.columns)


def _compute_dense_site_radii(
    sites: DataFrame, min_samples: int, max_meters: float
) -> DataFrame:
    """Return the `longest` link and `margin` of each site surrounded by dense cells, using the finest such grid."""
    num_steps = max(
        math.floor(2 * math.log2(max_meters / _LINK_CELLS / _FINEST_CELL_METERS)), 0
    )
    cell_sizes = [
        _FINEST_CELL_METERS * 2 ** (step / 2) for step in range(num_steps + 1)
    ]
    # Within a latitude band, cells with a fixed width in degrees are nearly square.
    site_cells = sites.withColumn("side", F.explode(F.lit(cell_sizes))).selectExpr(
        "site",
        "size",
        "side",
        "round(latitude, 1) AS band",
        f"floor(latitude * {METERS_PER_DEGREE}D / side) AS north",
        f"floor(longitude * cos(radians(band)) * {METERS_PER_DEGREE}D / side) AS east",
    )
    cell_key = ["side", "band", "north", "east"]
    dense_cells = (
        site_cells.groupBy(cell_key)
        .agg(F.sum("size").alias("points"))
        .filter(F.col("points") >= min_samples)
    )
    interior_cells = _filter_interior_cells(
        _filter_interior_cells(
            dense_cells.withColumn("deep", F.lit(True)), cell_key, "east"
        ),
        cell_key,
        "north",
    )
    # If a site is centered in 11 x 11 dense cells, any site whose core distance depends on it is centered in 7 x 7.
    margin = (
        f"{_LINK_CELLS} * side + greatest({_CORE_CELLS} * side, {MIN_DISTANCE_METERS}D)"
    )
    return (
        lookup_join(site_cells, interior_cells, cell_key, "inner")
        .groupBy("site")
        .agg(
            F.expr(f"{_LINK_CELLS} * min(side) AS longest"),
            F.expr(f"min(if(deep, {margin}, NULL)) AS margin"),
        )
    )


def _filter_interior_cells(cells: DataFrame, key: list[str], axis: str) -> DataFrame:
    """Keep the `cells` that have three contiguous neighbours on each side along `axis`.

    A cell stays `deep` only if it and its five neighbours on each side are all `deep`.
    """
    shifted_cells = cells.selectExpr(
        "*", "explode(sequence(-5, 5)) AS step"
    ).withColumn(axis, F.expr(f"{axis} + step"))
    agg_exprs = F.expr("count_if(abs(step) <= 3) = 7 AS amid"), F.expr(
        "count_if(deep) = 11 AS deep"
    )
    return shifted_cells.groupBy(key).agg(*agg_exprs).filter("amid")
