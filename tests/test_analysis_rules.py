"""Boundary tests for the analysis rules, using inputs small enough to verify by hand."""

import logging
import math

import pytest

from fairstop.analysis import (
    access,
    amenities,
    census,
    corridors,
    monitoring,
    recommendations,
    service,
    validation,
)
from fairstop.functions.geometry import METERS_PER_DEGREE
from fairstop.plans import recommendations as recommendation_plans
from fairstop.plans.sql import load_query
from fairstop.schemas import POINT_TYPE, PROXIMITY_SCORES, STOPS
from tests import brute_force
from tests.building import (
    timestamp_at,
    naive_timestamp_at,
    make_df,
    make_geojson,
    make_position_row,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
)


def history(spark, *rows):
    return make_df(spark, "vehicle_positions", rows)


def test_transit_dependency_requires_all_three_strict_thresholds(spark):
    def make_tract_row(tract_id, income, zero_vehicle, burdened, households=100):
        return tract_id, income, households, zero_vehicle, 100, burdened, 0, 0, None

    rows = [
        make_tract_row("dependent", 79_999, 31, 31),
        make_tract_row("income at limit", 80_000, 31, 31),
        make_tract_row("burden at limit", 1, 31, 30),
        make_tract_row("cars at limit", 1, 30, 31),
        make_tract_row("suppressed income", -666_666_666, 31, 31),
        make_tract_row("unknown but failing", None, 31, 0),
        make_tract_row("no households", 1, 0, 31, households=0),
    ]
    flagged_df = census.with_transit_dependency(
        census.compute_tract_indicators(make_df(spark, "acs_tracts", rows)), 100_000, 30
    )
    expected = zip(
        (row[0] for row in rows), [True, False, False, False, None, False, None]
    )
    assert_rows_equal(flagged_df.select("tract_id", "transit_dependent"), expected)


def test_score_is_weighted_mean_of_non_null_measures(spark):
    rows = [(0, 0, 0.2, 7), (1, 4, 0.6, 7), (2, 1, None, 7), (3, None, None, None)]
    measures_df = make_df(spark, "id int, parks long, food double, constant long", rows)
    scored_df = access.with_weighted_score(
        measures_df, "score", {"parks": 1, "food": 3, "constant": 1}
    )
    assert_rows_equal(
        scored_df.select("id", "score"), [(0, 0.0), (1, 0.8), (2, 0.125), (3, None)]
    )


def test_service_access_filters_by_service_type(spark):
    scores_df = make_df(
        spark,
        PROXIMITY_SCORES.ddl,
        [{"stop_id": "a", "park_count": 2}, {"stop_id": "b"}],
    )
    assert_rows_equal(
        access.service_access(scores_df, "Parks"),
        [("a", "Parks", 2.0, None), ("b", "Parks", None, None)],
    )
    with pytest.raises(ValueError, match="service type"):
        access.service_access(scores_df, "Ferries")


def test_amenities_are_filtered_by_layer_attributes_and_location(spark):
    # All records are synthetic, including the truncated ones.
    point_geojson = make_geojson("Point", [1, 2])
    records = [
        (
            1,
            "health",
            '{"facility_name": "Clinic", "section_330": true}',
            point_geojson,
        ),
        (2, "health", '{"section_330": false}', point_geojson),
        (3, "health", None, point_geojson),
        (4, "library", '{"name": "Books", "latitude": " 4 ", "longitude": "3"}', None),
        (5, "library", '{"latitude": "", "longitude": "3"}', point_geojson),
        (6, "school", '{"school_name": "Cut', point_geojson),
        (7, "School", "{}", point_geojson),
        (8, "park", "{}", point_geojson[:-3]),
    ]
    amenities_df = amenities.build_amenity_table(
        make_df(spark, "amenity_records", records * 2)
    )
    assert_rows_equal(
        amenities_df.select("amenity_id", "layer", "name", "point.lon", "point.lat"),
        [
            (1, "fqhc", "Clinic", 1.0, 2.0),
            (4, "library", "Books", 3.0, 4.0),
            (6, "school", None, 1.0, 2.0),
        ],
    )


def test_single_route_activity_distinguishes_idle_from_outage(spark):
    positions_df = history(
        spark,
        make_position_row(1, 0),
        make_position_row(2, 15, route="B"),
        make_position_row(3, 45, bus=None),
    )
    expected = [
        ("A", naive_timestamp_at(0), 1, True),
        ("A", naive_timestamp_at(15), 0, True),
        ("A", naive_timestamp_at(30), 0, False),
        ("A", naive_timestamp_at(45), 0, True),
    ]
    assert_rows_equal(service.route_activity(positions_df, "A"), expected)


def test_local_hours_handle_dst_transition(spark):
    sunday_offset_minutes = 4 * 1440
    positions_df = history(
        spark,
        *(
            make_position_row(hour, sunday_offset_minutes + 60 * hour)
            for hour in (6, 7, 27, 28)
        ),
    )
    hours_df = service.compute_hourly_profile(positions_df, "America/New_York").select(
        "day_type", "local_hour"
    )
    assert_rows_equal(
        hours_df, [("weekend", 1), ("weekend", 3), ("weekend", 23), ("weekday", 0)]
    )


def test_detects_gaps_at_range_boundaries_across_midnight_and_for_route_without_data(
    spark,
):
    positions_df = history(
        spark,
        make_position_row(1, 1380, route="inactive"),
        make_position_row(2, 1410),
        make_position_row(3, 1455),
        make_position_row(4, 1470, "B"),
    )
    routes_df = make_df(
        spark,
        "stored_routes",
        [("A", None, True), ("silent", None, True), ("inactive", None, False)],
    )
    assert_rows_equal(
        monitoring.check_gaps(positions_df, routes_df),
        [
            ("A", naive_timestamp_at(1380), naive_timestamp_at(1410), 2),
            ("A", naive_timestamp_at(1425), naive_timestamp_at(1455), 2),
            ("A", naive_timestamp_at(1470), naive_timestamp_at(1485), 1),
            ("silent", naive_timestamp_at(1380), naive_timestamp_at(1485), 7),
            (None, naive_timestamp_at(1395), naive_timestamp_at(1410), 1),
            (None, naive_timestamp_at(1425), naive_timestamp_at(1455), 2),
        ],
    )


def test_row_count_check_uses_24_hour_window_before_as_of(spark):
    positions_df = history(
        spark,
        *(make_position_row(slot, 15 * slot) for slot in range(100)),
        make_position_row(10, 150),
    )
    routes_df = make_df(
        spark, "stored_routes", [("A", None, True), ("silent", None, True)]
    )
    checks_df = monitoring.check_row_count(
        positions_df, routes_df, as_of=timestamp_at(1455)
    )
    assert collect_sorted_rows(
        checks_df, "route_id", "result", "found_slots", "found_rows"
    ) == [
        ("A", "pass", 96, 97),
        ("silent", "fail", 0, 0),
    ]


def test_schema_check_reports_drifted_columns_and_counts_nan_as_out_of_range(
    spark, caplog
):
    positions_df = history(
        spark,
        make_position_row(1, 0, lat=math.nan, bearing=360.0),
        make_position_row(2, 0, lat=-90.0, bearing=math.nan),
    )
    drifted_df = positions_df.withColumn(
        "longitude", positions_df["longitude"].cast("string")
    ).drop("vehicle_id")
    with caplog.at_level(logging.WARNING):
        checks_df = validation.check_positions(
            drifted_df,
            positions_df.select("route_id"),
            make_df(spark, "stop_id string", [("1",)]),
        )
    assert (
        "longitude is string" in caplog.text and "vehicle_id is missing" in caplog.text
    )
    failed_checks = collect_sorted_rows(
        checks_df.filter("result = 'fail'"), "rule_name", "violations"
    )
    assert failed_checks == [
        ("bearing_range", 1),
        ("coordinate_range", 1),
        ("vehicle_missing", 2),
    ]


def test_column_check_counts_missing_keys_and_failed_casts(spark):
    raw_df = make_df(
        spark,
        "stop_id string, latitude string",
        [(None, "1"), ("a", "n/a"), ("b", "40,5"), ("c", None)],
    )
    checks_df = validation.check_columns(raw_df, STOPS)
    assert checks_df.count() == len(STOPS.columns)
    assert_rows_equal(
        checks_df.filter("violations > 0"),
        [("stop_id", 1, "fail"), ("latitude", 2, "fail")],
    )


def test_coverage_gaps_respect_min_stops(spark):
    tracts_df = make_df(
        spark,
        "tract_id string, transit_dependent boolean, geometry string, zero_vehicle_households long",
        [("T", True, "mapped", 5)],
    )
    stops_df = make_df(
        spark,
        "stop_id string, tract_id string, sightings long",
        [("a", "T", 3), ("b", "T", 0)],
    )
    input_dfs = tracts_df, stops_df.drop("sightings"), stops_df.drop("tract_id")
    assert_rows_equal(recommendations.coverage_gaps(*input_dfs), [])
    assert_rows_equal(
        recommendations.coverage_gaps(*input_dfs, min_stops=2), [("T", 2, 5)]
    )


def test_recommendations_filter_by_top_n_or_category(spark, tiny_data_dir):
    top_df = recommendation_plans.recommend_access(spark, tiny_data_dir, top=2)
    assert_matches_sql(
        top_df,
        f"SELECT * FROM ({load_query('access_needs')}) WHERE priority <= 2",
        tiny_data_dir,
    )
    category_df = recommendation_plans.build_recommendations(
        spark, tiny_data_dir, category=3
    ).drop("recommendation")
    assert_matches_sql(
        category_df,
        f"SELECT * FROM ({load_query('recommendation_scores')}) WHERE category = 3",
        tiny_data_dir,
    )


def test_proposes_corridor_for_gaps_on_same_route_and_new_route_for_remote_gaps(spark):
    degrees_per_km = 1000 / METERS_PER_DEGREE
    gaps_df = make_df(
        spark,
        "gap_type string, tract_id string, beneficiaries long, latitude double, longitude double",
        [
            ("coverage", "north", 100, degrees_per_km, 0.0),
            ("coverage", "south", 500, -2 * degrees_per_km, 0.0),
            ("coverage", "remote", 50, 20 * degrees_per_km, 0.0),
            ("interborough", "north", 900, degrees_per_km, 0.0),
        ],
    )
    branch_points_df = make_df(
        spark,
        f"gap_type string, stop_id string, route_id string, point {POINT_TYPE}",
        [
            ("coverage", "s1", "local", {"lon": 0, "lat": 0}),
            ("interborough", "s2", "express", {"lon": 0, "lat": 4 * degrees_per_km}),
        ],
    )
    proposals_df = corridors.propose(gaps_df, branch_points_df)
    assert_rows_equal(
        proposals_df.select(
            "tract_id",
            "proposal",
            "route_id",
            "extension_meters",
            "beneficiaries_per_km",
            "priority",
        ),
        [
            ("north", "extend_route", "express", 3000.0, 300.0, 1),
            ("north", "redesign_corridor", "local", 1000.0, 200.0, 2),
            ("south", "redesign_corridor", "local", 2000.0, 200.0, 2),
            ("remote", "new_route", None, None, 10.0, 3),
        ],
    )


def test_every_gap_is_matched_to_nearest_stop_on_eligible_active_route(spark, data_dir):
    connection = connect_duckdb(data_dir)

    def fetch_rows(columns, query_name, where="true"):
        return connection.sql(
            f"SELECT {columns} FROM ({load_query(query_name)}) WHERE {where}"
        ).fetchall()

    stop_coords = {
        stop: coords
        for stop, *coords in fetch_rows(
            "stop_id, latitude, longitude", "stop_table", "geometry NOT NULL"
        )
    }
    out_of_borough_stops = {
        stop
        for (stop,) in fetch_rows(
            "stop_id", "stop_table", "geometry NOT NULL AND borough IS NULL"
        )
    }
    interborough_routes = {
        route
        for stop, route in fetch_rows("*", "stop_routes")
        if stop in out_of_borough_stops
    }
    active_links = [
        link
        for link in fetch_rows(
            "route_id, stop_id", "scheduled_vs_observed", "status = 'both'"
        )
        if link[1] in stop_coords
    ]
    proposals = collect_sorted_rows(
        recommendation_plans.propose_corridors(spark, data_dir)
    )

    gaps = [
        row
        for gap_type in ("coverage", "interborough")
        for row in fetch_rows(f"'{gap_type}', tract_id", f"{gap_type}_gaps")
    ]
    assert [row[:2] for row in proposals] == sorted(gaps)
    for gap_type, _, _, route, stop, latitude, longitude, meters, *_ in proposals:
        eligible_links = [
            link
            for link in active_links
            if gap_type == "coverage" or link[0] in interborough_routes
        ]
        assert (route, stop) in eligible_links
        min_distance = brute_force.pairwise_distances(
            [(latitude, longitude)],
            [stop_coords[candidate_stop] for _, candidate_stop in eligible_links],
        ).min()
        assert meters == pytest.approx(min_distance)
