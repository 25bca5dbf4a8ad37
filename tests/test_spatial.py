"""Tests for spatial joins against exact-arithmetic and brute-force reference implementations."""

import math
import random

import numpy as np
import pytest

from fairstop.functions.geometry import METERS_PER_DEGREE, with_geometry
from fairstop.operators.containment import PolygonIndex
from fairstop.operators.linking import link_nearby
from fairstop.operators.overlay import compute_area_shares
from fairstop.operators.proximity import PlaceIndex, nearest_within
from fairstop.schemas import POINT_TYPE, SHAPE_TYPE
from tests import brute_force
from tests.building import make_bbox_ring, make_df, make_geojson
from tests.comparing import assert_rows_equal, collect_sorted_rows

POINT_SCHEMA = "id int, latitude double, longitude double"
SHAPE_SCHEMA = f"key string, shape {SHAPE_TYPE}"
SQUARE_WITH_HOLE = [[make_bbox_ring(0, 0, 4, 4), make_bbox_ring(1, 1, 2, 2)]]


def add_row_ids(coordinates):
    return [(row_id, *point) for row_id, point in enumerate(coordinates)]


def make_star_ring(
    rng: random.Random, x: float, y: float, min_radius: float, max_radius: float
) -> list:
    """Return a concave ring with vertices snapped to a grid, so many test points fall on its edges and vertices."""
    angles = [2 * math.pi * step / 12 for step in range(12)]
    polar_coords = [(rng.uniform(min_radius, max_radius), angle) for angle in angles]
    ring = [
        [x + round(r * math.cos(a) * 4) / 4, y + round(r * math.sin(a) * 4) / 4]
        for r, a in polar_coords
    ]
    return (ring + ring[:1])[:: rng.choice([1, -1])]


def test_invalid_geometry_parses_to_null(spark):
    # The invalid GeoJSON strings are synthetic.
    invalid_geojson = [
        None,
        "",
        '{"type": "Point", "coordinates": [1, ',
        make_geojson("Point", [1, 2]) + " trailing",
        make_geojson("Point", [1]),
        make_geojson("Point", [1, 91]),
        make_geojson("Point", ["1", True]),
        make_geojson("LineString", [[0, 0], [1, 1]]),
        make_geojson("Polygon", []),
        make_geojson("Polygon", [[]]),
        make_geojson("Polygon", [[[0, 0], [1, None], [1, 1], [0, 0]]]),
        make_geojson("MultiPolygon", [make_bbox_ring(0, 0, 1, 1)]),
    ]
    valid_geojson = [
        make_geojson("Point", [1.5, 2, 30]),
        make_geojson("Polygon", SQUARE_WITH_HOLE[0]),
        make_geojson("MultiPolygon", SQUARE_WITH_HOLE),
    ]
    parsed_df = with_geometry(
        make_df(
            spark, "id int, geometry string", enumerate(valid_geojson + invalid_geojson)
        )
    )
    expected = [
        (0, "Point", {"lon": 1.5, "lat": 2.0}, None),
        (1, "Polygon", None, SQUARE_WITH_HOLE),
        (2, "MultiPolygon", None, SQUARE_WITH_HOLE),
    ]
    assert_rows_equal(
        parsed_df,
        expected + [(3 + n, None, None, None) for n in range(len(invalid_geojson))],
    )


@pytest.mark.parametrize("per_degree", [1, 8])
def test_point_in_polygon_matches_exact_arithmetic(spark, per_degree):
    rng = random.Random(per_degree)
    shapes = {
        f"shape{n}": [
            [
                make_star_ring(rng, n - 1, -1, 2, 4),
                make_star_ring(rng, n - 1, -1, 0.7, 1.4),
            ],
            [make_star_ring(rng, n, 6, 0.8, 2)],
        ]
        for n in range(3)
    }
    grid_points = [
        (lat / 4, lon / 4) for lat in range(-22, 34) for lon in range(-22, 22)
    ]
    relations = {
        (point_id, key): brute_force.classify_point(shape, lon, lat)
        for point_id, (lat, lon) in enumerate(grid_points)
        for key, shape in shapes.items()
    }
    index = PolygonIndex.build(
        make_df(spark, SHAPE_SCHEMA, shapes.items()), "key", per_degree
    )
    points_df = make_df(spark, POINT_SCHEMA, add_row_ids(grid_points))
    for include_outline, matching_relations in (
        (True, {"inside", "outline"}),
        (False, {"inside"}),
    ):
        matches_df = index.matches(points_df, include_outline=include_outline)
        assert_rows_equal(
            matches_df.select("id", "key"),
            [
                pair
                for pair, relation in relations.items()
                if relation in matching_relations
            ],
        )


def test_locate_returns_one_row_per_point_and_breaks_ties_by_smallest_key(spark):
    shapes_df = make_df(
        spark,
        SHAPE_SCHEMA,
        [
            ("b", SQUARE_WITH_HOLE),
            ("a", [[make_bbox_ring(4, 0, 6, 4)]]),
            ("none", None),
        ],
    )
    index = PolygonIndex.build(shapes_df, "key", per_degree=2)
    coords = [
        (3, 3),
        (1.5, 1.5),
        (2, 0),
        (2, 4),
        (1, 1.5),
        (9, 9),
        (None, 3),
        (math.nan, 3),
        (1e300, math.inf),
    ]
    points_df = make_df(spark, POINT_SCHEMA, add_row_ids(coords) * 2)
    covering_keys = [
        key
        for _, key in collect_sorted_rows(
            index.locate(points_df, include_outline=True), "id", "key"
        )
    ]
    containing_keys = [
        key
        for _, key in collect_sorted_rows(
            index.locate(points_df, include_outline=False), "id", "key"
        )
    ]
    assert covering_keys == ["b", None, "b", "a", "b", None, None, None, None]
    assert containing_keys == ["b"] + [None] * 8


def test_area_shares_handle_holes_multipolygons_and_winding_order(spark):
    tracts = [
        ("holed", SQUARE_WITH_HOLE),
        ("flat", [[[[0, 0], [2, 2], [0, 0]]]]),
        ("none", None),
    ]
    areas = [
        ("half", [[make_bbox_ring(0, 0, 2, 4)[::-1]]]),
        ("triangle", [[[[0, 0], [6, 0], [0, 6], [0, 0]]]]),
        ("islands", [[make_bbox_ring(-1, -1, 1, 1)], [make_bbox_ring(3, 3, 5, 5)]]),
        ("touching", [[make_bbox_ring(0, 4, 4, 5)]]),
        ("in the hole", [[make_bbox_ring(1, 1, 2, 2)]]),
    ]
    areas_df = make_df(spark, SHAPE_SCHEMA, areas).withColumnRenamed("key", "other")
    shares_df = compute_area_shares(
        make_df(spark, SHAPE_SCHEMA, tracts), "key", areas_df, "other", per_degree=2
    ).filter("share > 1e-9")
    assert_rows_equal(
        shares_df,
        [
            ("holed", "half", 7 / 15),
            ("holed", "triangle", 13 / 15),
            ("holed", "islands", 2 / 15),
        ],
    )


def test_area_shares_of_fully_covered_shape_sum_to_one(spark):
    rng = random.Random(3)
    shapes = [
        (
            str(n),
            [[make_star_ring(rng, 0, 0, 2, 4), make_star_ring(rng, 0, 0, 0.7, 1.4)]],
        )
        for n in range(5)
    ]
    shared_boundary = make_star_ring(rng, 0.25, 0.5, 1, 3.5)
    coverage_df = make_df(
        spark,
        SHAPE_SCHEMA,
        [
            ("in", [[shared_boundary]]),
            ("out", [[make_bbox_ring(-5, -5, 5, 5), shared_boundary]]),
        ],
    ).toDF("other", "shape")
    shares_df = compute_area_shares(
        make_df(spark, SHAPE_SCHEMA, shapes), "key", coverage_df, "other", per_degree=1
    )
    assert_rows_equal(
        shares_df.groupBy("key").sum("share"), [(key, 1.0) for key, _ in shapes]
    )


def test_distance_joins_match_brute_force_including_antimeridian_and_pole(spark):
    rng = np.random.default_rng(1)
    centres = [(40.7, -73.8), (0, 0), (-60, 180), (89.995, 0)]
    coords = np.vstack([centre + rng.normal(0, 0.012, (120, 2)) for centre in centres])
    coords = np.c_[coords[:, 0].clip(-90, 90), (coords[:, 1] + 180) % 360 - 180]
    stops = coords[::2]
    sites = np.repeat(coords[1::4], 2, axis=0)
    distances = brute_force.pairwise_distances(stops, sites)
    points_df = make_df(spark, POINT_SCHEMA, add_row_ids(stops.tolist()))
    places_df = make_df(
        spark,
        f"site int, point {POINT_TYPE}",
        [(n, {"lat": lat, "lon": lon}) for n, (lat, lon) in enumerate(sites)],
    )

    pairs_df = (
        PlaceIndex.build(places_df, 700).pairs(points_df).select("id", "site", "meters")
    )
    assert_rows_equal(
        pairs_df,
        [
            (int(i), int(j), float(distances[i, j]))
            for i, j in np.argwhere(distances <= 700)
        ],
    )

    nearest_df = nearest_within(
        points_df.filter("latitude < 89"), places_df, "site", 900, first_meters=100
    )
    expected = [
        (
            (i, int(row.argmin()), float(row.min()))
            if row.min() <= 900
            else (i, None, None)
        )
        for i, row in enumerate(distances)
        if stops[i, 0] < 89
    ]
    assert_rows_equal(nearest_df.select("id", "site", "meters"), expected)


def test_polygon_distance_is_zero_inside_and_to_nearest_edge_outside(spark):
    step = 100 / METERS_PER_DEGREE
    park = [
        [
            make_bbox_ring(0, 0, 30 * step, 30 * step),
            make_bbox_ring(10 * step, 10 * step, 20 * step, 20 * step),
        ]
    ]
    coords = [(5, 5), (0, 7), (12, 15), (15, 15), (-3.99, 5), (-4.01, 5), (-2, -2)]
    points_df = make_df(
        spark,
        POINT_SCHEMA,
        add_row_ids((lat * step, lon * step) for lat, lon in coords),
    )
    index = PlaceIndex.build(make_df(spark, SHAPE_SCHEMA, [("park", park)]), 400)
    actual = dict(collect_sorted_rows(index.pairs(points_df), "id", "meters"))
    assert actual == pytest.approx(
        {0: 0, 1: 0, 2: 200, 4: 399, 6: math.hypot(200, 200)}
    )


def test_index_cells_prune_distant_polygon_edges_without_changing_distances(spark):
    rng = np.random.default_rng(4)
    angles = np.linspace(0, 2 * np.pi, 1200, endpoint=False)
    base_ring = (1 + 0.2 * np.sin(9 * angles))[:, None] * np.c_[
        2 * np.cos(angles), np.sin(angles)
    ]
    rings = [(10, 60) + size * base_ring for size in (0.03, 0.012)]
    coords = (10, 60) + rng.uniform(-1, 1, (1500, 2)) * (0.08, 0.04)
    index = PlaceIndex.build(
        make_df(spark, SHAPE_SCHEMA, [("park", [[ring.tolist() for ring in rings]])]),
        200,
    )
    assert index.cells.selectExpr("max(size(flatten(flatten(shape))))").first()[0] < 400

    expected = {}
    for point_id, point in enumerate(coords):
        scale = METERS_PER_DEGREE * np.array([math.cos(math.radians(point[1])), 1])
        a, b = (
            (np.vstack([np.roll(ring, shift, 0) for ring in rings]) - point) * scale
            for shift in (0, 1)
        )
        edge_fraction = (-(a * (b - a)).sum(1) / ((b - a) ** 2).sum(1)).clip(0, 1)
        winding_number = np.angle((b @ (1, 1j)) / (a @ (1, 1j))).sum() / (2 * np.pi)
        expected[point_id] = (
            0
            if round(winding_number) % 2
            else np.hypot(*(a + edge_fraction[:, None] * (b - a)).T).min()
        )
    actual = dict(
        collect_sorted_rows(
            index.pairs(
                make_df(spark, POINT_SCHEMA, add_row_ids(coords[:, ::-1].tolist()))
            ),
            "id",
            "meters",
        )
    )
    assert actual == pytest.approx(
        {point_id: meters for point_id, meters in expected.items() if meters <= 200}
    )


@pytest.mark.parametrize("slices", [2, 6])
def test_link_nearby_matches_brute_force_connected_components(spark, slices):
    rng = np.random.default_rng(slices)
    step = 1 / METERS_PER_DEGREE
    cluster_centres = [
        (1 + north * step, 1 + east * step)
        for north, east in ((0, 0), (310, 310), (640, 640))
    ]
    coords = np.vstack(
        [
            rng.uniform(0, 6000 * step, (200, 2)),
            *(c + rng.normal(0, 9 * step, (150, 2)) for c in cluster_centres),
        ]
    )
    coords = np.vstack([coords, np.repeat(coords[:1], 50, axis=0)])
    nearby_pairs = np.argwhere(
        brute_force.pairwise_distances(coords, coords) <= 400
    ).tolist()
    edges = collect_sorted_rows(
        link_nearby(
            make_df(spark, POINT_SCHEMA, add_row_ids(coords.tolist())),
            "id",
            400,
            slices,
        )
    )
    assert brute_force.components(edges) == brute_force.components(nearby_pairs)
    assert len(edges) < 2 * len(coords)
