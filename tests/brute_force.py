"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby, pairwise
from math import comb

import numpy as np

EARTH_RADIUS_METERS = 6_371_008.8


def pairwise_distances(a, b) -> np.ndarray:
    """Great-circle meters between all (latitude, longitude) of `a` and all of `b`."""
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METERS * np.arcsin(np.sqrt(haversine))


def classify_point(multipolygon, lon: float, lat: float) -> str:
    """Classify a point as 'outline' (on the boundary), 'inside' or 'outside' by ray casting in exact arithmetic."""
    x, y, inside = Fraction(lon), Fraction(lat), False
    for a, b in (
        edge for polygon in multipolygon for ring in polygon for edge in pairwise(ring)
    ):
        if not min(a[1], b[1]) <= lat <= max(a[1], b[1]):
            continue
        x1, y1, x2, y2 = map(Fraction, (*a, *b))
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
            x1, x2
        ):
            return "outline"
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return "inside" if inside else "outside"


def components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b, *_ in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        result.add(frozenset(component))
        unvisited -= component
    return result


def pagerank(edges, damping: float = 0.85) -> dict:
    nodes = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes[a], nodes[b]] = weights[nodes[b], nodes[a]] = weight
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def _cluster_weight_fractions(edges, labels):
    total_weight = sum(weight for *_, weight in edges)
    edge_fractions = Counter()
    degree_fractions = Counter()
    for a, b, weight in edges:
        edge_fractions[frozenset((labels[a], labels[b]))] += weight / total_weight
        degree_fractions[labels[a]] += weight / total_weight / 2
        degree_fractions[labels[b]] += weight / total_weight / 2
    return edge_fractions, degree_fractions


def modularity(edges, labels) -> float:
    edge_fractions, degree_fractions = _cluster_weight_fractions(edges, labels)
    return sum(
        edge_fractions[frozenset([cluster])] - fraction**2
        for cluster, fraction in degree_fractions.items()
    )


def best_merge_gain(edges, labels) -> float:
    edge_fractions, degree_fractions = _cluster_weight_fractions(edges, labels)
    pairs = (
        (fraction, *pair) for pair, fraction in edge_fractions.items() if len(pair) == 2
    )
    return max(
        (
            fraction - 2 * degree_fractions[a] * degree_fractions[b]
            for fraction, a, b in pairs
        ),
        default=0.0,
    )


def louvain(edges) -> dict:
    """Run sequential Louvain community detection, visiting nodes in sorted order."""
    labels = {endpoint: endpoint for edge in edges for endpoint in edge[:2]}
    while True:
        adjacency = defaultdict(Counter)
        for a, b, weight in edges:
            adjacency[labels[a]][labels[b]] += weight
            adjacency[labels[b]][labels[a]] += weight
        cluster_of = {node: node for node in adjacency}
        cluster_degree = Counter({node: adjacency[node].total() for node in adjacency})
        total_degree, moved = cluster_degree.total(), True
        while moved:
            moved = False
            for node in sorted(adjacency):
                degree, weight_to = adjacency[node].total(), Counter(
                    {cluster_of[node]: 0}
                )
                for neighbour, weight in adjacency[node].items():
                    weight_to[cluster_of[neighbour]] += weight * (neighbour != node)
                cluster_degree[cluster_of[node]] -= degree
                best = max(
                    weight_to,
                    key=lambda c: weight_to[c] * total_degree
                    - degree * cluster_degree[c],
                )
                cluster_degree[best] += degree
                moved, cluster_of[node] = moved or best != cluster_of[node], best
        if len(set(cluster_of.values())) == len(cluster_of):
            return labels
        labels = {node: cluster_of[cluster] for node, cluster in labels.items()}


def hdbscan(points, min_samples: int, min_size: int, max_meters: float) -> list[int]:
    """Run HDBSCAN using Prim's minimum spanning tree over all pairs, merging equal-length edges in one step."""
    lat, lon = np.radians(points).T
    axes = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)

    def distances_from(i: int) -> np.ndarray:
        chord = np.sqrt(sum((axis - axis[i]) ** 2 for axis in axes))
        return np.maximum(2 * EARTH_RADIUS_METERS * np.arcsin(chord / 2), 1.0)

    n = len(points)
    core_dist = np.array(
        [
            np.partition(distances_from(i), min_samples - 1)[min_samples - 1]
            for i in range(n)
        ]
    )
    min_dist = np.full(n, np.inf)
    parent = np.zeros(n, int)
    in_tree = np.zeros(n, bool)
    mst_edges = []
    current = 0
    for _ in range(n - 1):
        in_tree[current], min_dist[current] = True, np.inf
        reachability = np.maximum(
            distances_from(current), np.maximum(core_dist, core_dist[current])
        )
        closer = ~in_tree & (reachability < min_dist)
        min_dist[closer], parent[closer] = reachability[closer], current
        current = int(min_dist.argmin())
        mst_edges.append((min_dist[current], int(parent[current]), current))

    # Each group tracks its points, the summed densities at which they joined its cluster ("mass"),
    # and its selected subclusters ("chosen") with their total stability ("worth").
    root_of = list(range(n))
    groups = {
        i: {"points": [i], "mass": 0.0, "worth": 0.0, "chosen": []} for i in root_of
    }
    for meters, tied_edges in groupby(
        sorted(e for e in mst_edges if e[0] <= max_meters), key=lambda e: e[0]
    ):
        for roots in components([(root_of[a], root_of[b]) for _, a, b in tied_edges]):
            new_root, *other_roots = sorted(
                roots, key=lambda root: -len(groups[root]["points"])
            )
            large_groups = [
                groups[root]
                for root in roots
                if len(groups[root]["points"]) >= min_size
            ]
            group = groups[new_root]
            if len(large_groups) > 1:
                total_stability, selected = 0.0, []
                for child in large_groups:
                    stability = child["mass"] - len(child["points"]) / meters
                    total_stability += max(stability, child["worth"])
                    selected += (
                        [list(child["points"])]
                        if stability >= child["worth"]
                        else child["chosen"]
                    )
                group.update(worth=total_stability, chosen=selected)
            added = [
                point for root in other_roots for point in groups.pop(root)["points"]
            ]
            group["points"] += added
            group["mass"] = (
                group["mass"] + len(added) / meters
                if len(large_groups) == 1
                else len(group["points"]) / meters
            )
            for point in added:
                root_of[point] = new_root
    labels = [-1] * n
    for group in groups.values():
        for cluster in group["chosen"] or [group["points"]] * (
            len(group["points"]) >= min_size
        ):
            for point in cluster:
                labels[point] = cluster[0]
    return labels


def adjusted_rand_index(a, b) -> float:
    pairs_ab, pairs_a, pairs_b = (
        sum(comb(n, 2) for n in Counter(labels).values())
        for labels in (zip(a, b), a, b)
    )
    expected = pairs_a * pairs_b / comb(len(a), 2)
    return (
        1.0
        if pairs_ab == pairs_a == pairs_b
        else (pairs_ab - expected) / ((pairs_a + pairs_b) / 2 - expected)
    )


def clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum()
        for c in set(labels)
    )


def kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), k, replace=False
    )
    for _ in range(300):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == c].mean(axis=0) for c in set(labels)])
    return clustering_cost(points, labels)
