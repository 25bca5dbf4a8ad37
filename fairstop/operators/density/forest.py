"""Per-tile computation of the minimum spanning forest under mutual reachability distance.

Core distances and the forest are both computed by doubling a search radius and processing only what the previous
radius left unresolved. Dense areas are therefore resolved at a small radius and never compared with every site in
range. Distances are chord lengths, which at 1 km differ from great-circle distances by a micrometer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from fairstop.operators.graph.components import merge_groups

LINK_SCHEMA = "src long, dst long, meters double, src_size long, dst_size long, src_level double, dst_level double"
MIN_DISTANCE_METERS = 1.0

_PAIRS_PER_BATCH = 1_000_000
_CELL_ROW_STRIDE = 2**32


def compute_tile_links(
    tile: pd.DataFrame, min_samples: int, min_size: int, max_meters: float
) -> pd.DataFrame:
    """Return the forest links whose lower-id site the tile owns, with each endpoint's size and core distance.

    Every tile breaks ties by site id, so the union over all tiles contains every link of the global forest.
    A site that is large enough to be a cluster on its own gets a self-loop.
    """
    tile = tile.sort_values("site")
    site_ids, size, is_owned, max_link_meters = (
        tile[name].to_numpy() for name in ("site", "size", "own", "longest")
    )
    space = _TileSpace(tile[["x", "y", "z"]].to_numpy(), max_meters)
    core_distances = _compute_core_distances(space, size, min_samples)
    self_loop_sites = np.flatnonzero((size >= min_size) & np.isfinite(core_distances))
    links = np.hstack(
        [
            _build_spanning_forest(space, core_distances),
            [self_loop_sites, self_loop_sites],
        ]
    )
    src, dst = links[
        :,
        is_owned[links[0]]
        & (space.distance(*links) <= max_link_meters[links].min(axis=0)),
    ]
    endpoint_columns = {
        "src": site_ids[src],
        "dst": site_ids[dst],
        "src_size": size[src],
        "dst_size": size[dst],
    }
    return pd.DataFrame(
        {
            **endpoint_columns,
            "meters": space.reachability(core_distances, src, dst),
            "src_level": core_distances[src],
            "dst_level": core_distances[dst],
        }
    )


class _TileSpace:
    """Distances between a tile's sites, and grid indexing of their projection onto the tangent plane."""

    def __init__(self, xyz: np.ndarray, max_meters: float):
        self.axes = np.ascontiguousarray(xyz.T)
        tangents = np.linalg.svd(xyz[:1])[2][1:]
        self.plane = np.einsum("ij,kj->ik", xyz - xyz[0], tangents)
        num_halvings = max(0, int(np.log2(max_meters / MIN_DISTANCE_METERS)))
        self.radii = max_meters / 2.0 ** np.arange(num_halvings, -1, -1)

    def distance(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.sqrt(sum((axis[src] - axis[dst]) ** 2 for axis in self.axes)),
            MIN_DISTANCE_METERS,
        )

    def reachability(
        self, core_distances: np.ndarray, src: np.ndarray, dst: np.ndarray
    ) -> np.ndarray:
        return np.maximum(
            self.distance(src, dst),
            np.maximum(core_distances[src], core_distances[dst]),
        )

    def cells(self, radius: float) -> np.ndarray:
        row, column = np.floor(self.plane / radius).astype(np.int64).T
        return row * _CELL_ROW_STRIDE + column


def _compute_core_distances(
    space: _TileSpace, size: np.ndarray, min_samples: int
) -> np.ndarray:
    """Return each site's distance to its `min_samples`-th nearest point, or infinity if beyond the largest radius."""
    core_distances = np.full(len(size), np.inf)
    for radius in space.radii:
        cell_ids = space.cells(radius)
        pending = np.flatnonzero(np.isinf(core_distances))
        order = np.argsort(cell_ids)
        starts, stops = _get_neighbour_ranges(cell_ids[order], cell_ids[pending])
        prefix_sums = np.concatenate([[0], np.cumsum(size[order])])
        has_enough_points = (prefix_sums[stops] - prefix_sums[starts]).sum(
            axis=1
        ) >= min_samples
        for src, positions in _iter_pair_batches(
            pending[has_enough_points],
            starts[has_enough_points],
            stops[has_enough_points],
        ):
            meters = space.distance(src, order[positions])
            in_radius = np.flatnonzero(meters <= radius)
            in_radius = in_radius[np.lexsort((meters[in_radius], src[in_radius]))]
            src = src[in_radius]
            meters = meters[in_radius]
            point_counts = size[order[positions[in_radius]]]
            closer_counts = np.cumsum(point_counts) - point_counts
            closer_counts -= closer_counts[np.searchsorted(src, src)]
            is_kth_nearest = (closer_counts < min_samples) & (
                closer_counts + point_counts >= min_samples
            )
            core_distances[src[is_kth_nearest]] = meters[is_kth_nearest]
    return core_distances


def _build_spanning_forest(space: _TileSpace, core_distances: np.ndarray) -> np.ndarray:
    """Return the forest's links as a 2 x N array of site indices, with the lower index in the first row."""
    group_ids = np.arange(len(core_distances))
    forest = []
    for radius in space.radii:
        selected_links = np.empty((2, 0), np.int64)
        merged_group_ids = group_ids
        for src, dst in _iter_cross_group_pairs(
            space.cells(radius), group_ids, np.flatnonzero(core_distances <= radius)
        ):
            in_radius = space.distance(src, dst) <= radius
            links = np.hstack(
                [selected_links, np.sort([src[in_radius], dst[in_radius]], axis=0)]
            )
            order = np.lexsort(
                (
                    links[0] * len(core_distances) + links[1],
                    space.reachability(core_distances, *links),
                )
            )
            selected_links, merged_group_ids = _select_boruvka_links(
                links[:, order], group_ids
            )
        forest.append(selected_links)
        group_ids = merged_group_ids
    return np.hstack(forest)


def _select_boruvka_links(
    links: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Boruvka's algorithm on links sorted by weight. Return the selected links and the resulting group ids."""
    selected_links = [links[:, :0]]
    while (links := links[:, group_ids[links[0]] != group_ids[links[1]]]).size:
        num_links = links.shape[1]
        min_link_index = np.full(len(group_ids), num_links)
        np.minimum.at(
            min_link_index, group_ids[links].ravel(), np.tile(np.arange(num_links), 2)
        )
        selected_links.append(
            links[:, np.unique(min_link_index[min_link_index < num_links])]
        )
        group_ids = merge_groups(group_ids, *selected_links[-1])
    return np.hstack(selected_links), group_ids


def _iter_cross_group_pairs(
    cell_ids: np.ndarray, group_ids: np.ndarray, sites: np.ndarray
) -> Iterator[tuple]:
    """Yield pairs of `sites` in neighbouring cells and different groups, without generating same-group pairs."""
    sites = sites[np.lexsort((group_ids[sites], cell_ids[sites]))]
    is_run_start = np.ones(len(sites), bool)
    is_run_start[1:] = (np.diff(cell_ids[sites]) != 0) | (
        np.diff(group_ids[sites]) != 0
    )
    run_heads = sites[is_run_start]
    run_offsets = np.append(np.flatnonzero(is_run_start), len(sites))
    for src, runs in _iter_pair_batches(
        sites, *_get_neighbour_ranges(cell_ids[run_heads], cell_ids[sites])
    ):
        is_cross_group = group_ids[src] < group_ids[run_heads[runs]]
        for batch_src, positions in _iter_pair_batches(
            src[is_cross_group],
            run_offsets[runs[is_cross_group], None],
            run_offsets[runs[is_cross_group] + 1, None],
        ):
            yield batch_src, sites[positions]


def _get_neighbour_ranges(
    sorted_cells: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each of `cells`, the three index ranges of `sorted_cells` that cover its 3 x 3 neighbourhood."""
    rows = cells[:, None] + np.array([-_CELL_ROW_STRIDE, 0, _CELL_ROW_STRIDE])
    return np.searchsorted(sorted_cells, rows - 1), np.searchsorted(
        sorted_cells, rows + 2
    )


def _iter_pair_batches(
    items: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    """Pair each item with every index in its ranges, yielding batches that never split an item's pairs."""
    lengths = stops - starts
    pair_counts = lengths.sum(axis=1)
    batch_ids = np.cumsum(pair_counts) // _PAIRS_PER_BATCH
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        batch_lengths = lengths[in_batch].ravel()
        offsets = starts[in_batch].ravel() - (np.cumsum(batch_lengths) - batch_lengths)
        yield np.repeat(items[in_batch], pair_counts[in_batch]), np.repeat(
            offsets, batch_lengths
        ) + np.arange(batch_lengths.sum())
