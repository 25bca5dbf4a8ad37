"""Tests for the stops and routes that serve each amenity. All locations, stops and routes are synthetic."""

import pytest

from fairstop.analysis.access import compute_bus_access
from fairstop.analysis.amenities import build_amenity_table
from fairstop.functions.geometry import METERS_PER_DEGREE
from fairstop.schemas import STOP_ROUTES
from tests.building import make_bbox_ring, make_df, make_geojson
from tests.comparing import assert_rows_equal


@pytest.fixture
def amenities(spark):
    point_geojson = make_geojson("Point", [0, 1])
    records = [
        *[(1, "school", "{}", point_geojson)] * 2,
        (2, "subway", None, point_geojson),
        (
            3,
            "park",
            None,
            make_geojson("Polygon", [make_bbox_ring(-0.01, 0.99, 0.01, 1.01)]),
        ),
        (4, "school", None, make_geojson("Point", [5, 5])),
        (5, "school", None, None),
    ]
    return build_amenity_table(make_df(spark, "amenity_records", records))


@pytest.fixture
def stops(spark):
    north_offsets = [
        ("unserved", 1),
        (None, 2),
        ("twice", 100),
        ("twice", 200),
        ("routeless", 300),
        ("hub", 399),
        ("far", 401),
    ]
    rows = [
        (stop_id, 1 + meters / METERS_PER_DEGREE, 0.0)
        for stop_id, meters in north_offsets
    ]
    return make_df(
        spark,
        "stop_id string, latitude double, longitude double",
        [*rows, ("unlocated", None, 0.0)],
    )


def test_handles_duplicates_and_nulls_and_computes_distances_once(
    spark, amenities, stops, no_broadcast, written_plans
):
    stop_routes = [
        ("twice", "A"),
        ("hub", "A"),
        ("hub", "B"),
        ("hub", "B"),
        ("far", "C"),
    ]
    stop_routes += [
        ("routeless", None),
        (None, "D"),
        ("unlocated", "E"),
        ("unknown", "F"),
    ]
    assert_rows_equal(
        compute_bus_access(
            amenities, stops, make_df(spark, STOP_ROUTES.ddl, stop_routes), 400
        ),
        [
            (1, "school", 3, 2, 100.0),
            (2, "subway", 3, 2, 100.0),
            (3, "park", 4, 3, 0.0),
            (4, "school", 0, 0, None),
        ],
    )
    assert sum("ASIN" in plan for plan in written_plans) == 1
    assert not any("Expand" in plan for plan in written_plans)


def test_keeps_all_amenities_when_stop_routes_is_empty(spark, amenities, stops):
    assert_rows_equal(
        compute_bus_access(
            amenities, stops, make_df(spark, STOP_ROUTES.ddl, []), 400
        ).drop("layer"),
        [(amenity_id, 0, 0, None) for amenity_id in (1, 2, 3, 4)],
    )
