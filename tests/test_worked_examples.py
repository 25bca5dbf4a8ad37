"""Tests for reports on small synthetic datasets, with hand-computed results and boundary cases for each rule."""

import pytest

from fairstop.analysis import (
    access,
    amenities,
    census,
    equity,
    monitoring,
    network,
    positions,
    presence,
    recommendations,
    service,
    timetable,
    validation,
)
from fairstop.functions.geometry import METERS_PER_DEGREE
from fairstop.operators.ranking import with_priority
from fairstop.schemas import PROXIMITY_SCORES, STOP_ROUTES, STOPS, TRACT_NTA
from fairstop.settings import DEFAULTS
from tests.building import (
    timestamp_at,
    make_bbox_ring,
    naive_timestamp_at,
    make_df,
    make_geojson,
    make_position_row,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

STOP_LOCATION_SCHEMA = "stop_id string, latitude double, longitude double"
# Columns: stop ID, tract ID, the tract's transit dependency flag, access score, frequency, service quality tier.
STUDY_STOP_ROWS = [
    ("a", "T1", True, 0.2, 0.1, "Low"),
    ("b", "T1", True, 0.5, 0.1, "Low"),
    ("c", "T1", True, 0.2, 0.7, "High"),
    ("d", "T2", False, 0.1, 0.3, "Medium"),
    ("e", "T3", None, None, 0.1, "Low"),
    ("f", None, None, 0.0, 0.1, "Low"),
]


@pytest.fixture(scope="module")
def studied(spark):
    ddl = "stop_id string, tract_id string, transit_dependent boolean, composite_score double, frequency double"
    return make_df(spark, f"{ddl}, service_quality_tier string", STUDY_STOP_ROWS)


@pytest.fixture(scope="module")
def dependency(studied):
    return studied.select("stop_id", "tract_id", "transit_dependent")


@pytest.fixture(scope="module")
def frequencies(studied):
    return studied.select("stop_id", "frequency", "service_quality_tier")


@pytest.fixture(scope="module")
def overlay(studied, dependency):
    return equity.overlay(studied.select("stop_id", "composite_score"), dependency, 0.5)


@pytest.fixture(scope="module")
def overlaps(spark):
    return make_df(
        spark,
        TRACT_NTA.ddl,
        [("T1", "N1", None, 0.25), ("T1", "N2", None, 0.75), ("T2", "N2", None, 1.0)],
    )


@pytest.fixture(scope="module")
def ntas(spark):
    return make_df(
        spark,
        "nta_shapes",
        [
            ("N1", "One", make_square_geojson(0)),
            ("N2", None, make_square_geojson(0.01)),
            ("N3", "Empty"),
        ],
    )


def make_square_geojson(west, side=0.01):
    return make_geojson("Polygon", [make_bbox_ring(west, 1, west + side, 1 + side)])


def history(spark, *rows):
    return make_df(spark, "vehicle_positions", rows)


def test_overlay_flags_only_scores_below_threshold_in_dependent_tracts(overlay):
    assert collect_sorted_rows(overlay, "stop_id", "low_access", "flagged") == [
        ("a", True, True),
        ("b", False, False),
        ("c", True, True),
        ("d", True, False),
        ("e", None, False),
        ("f", True, False),
    ]


def test_threshold_sweep_counts_scores_strictly_below_each_threshold(overlay):
    counts_by_threshold = {
        percent: counts
        for percent, *counts in collect_sorted_rows(equity.sweep_thresholds(overlay))
    }
    expected = {
        0: [0, 0, 0],
        5: [1, 0, 0],
        20: [2, 0, 0],
        25: [4, 2, 1],
        50: [4, 2, 1],
        55: [5, 3, 1],
        100: [5, 3, 1],
    }
    assert (
        len(counts_by_threshold) == 21
        and {percent: counts_by_threshold[percent] for percent in expected} == expected
    )


def test_concentration_by_dependency_tract_and_neighborhood(
    overlay, frequencies, overlaps
):
    expected_groups = [
        ("dependent", 3, 1, 1 / 3, 1.0),
        ("not_dependent", 1, 0, 0.0, 0.0),
        ("unknown", 2, 1, 0.5, 1.5),
    ]
    assert_rows_equal(
        equity.compute_concentration(overlay, frequencies), expected_groups
    )
    assert_rows_equal(
        equity.area_concentration(overlay, frequencies, overlaps),
        [
            ("tract", "T1", "dependent", 3.0, 1.0, 1 / 3, 1.0),
            ("tract", "T2", "not_dependent", 1.0, 0.0, 0.0, 0.0),
            ("tract", "T3", "unknown", 1.0, 0.0, 0.0, 0.0),
            ("nta", "N1", "dependent", 0.75, 0.25, 1 / 3, 1.0),
            ("nta", "N2", "dependent", 2.25, 0.75, 1 / 3, 1.0),
            ("nta", "N2", "not_dependent", 1.0, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows_equal(
        equity.compute_concentration(
            overlay.filter("stop_id = 'b'"), frequencies, ["tract_id"]
        ),
        [("T1", 1, 0, 0.0, None)],
    )


def test_scorecard_weights_stops_by_overlap(overlay, frequencies, overlaps, ntas):
    assert_rows_equal(
        equity.build_scorecard(overlay, frequencies, overlaps, ntas),
        [
            ("N1", "One", 0.75, 0.3, 0.3, 0.25),
            ("N2", None, 3.25, 0.3, (0.75 * 0.9 + 0.1) / 3.25, 0.75),
            ("N3", "Empty", 0.0, None, None, 0.0),
        ],
    )


def test_nta_rollup_apportions_households_and_averages_non_null_indicators(
    spark, overlaps, ntas
):
    acs_df = make_df(
        spark,
        "acs_tracts",
        [
            ("T1", 40_000, 100, 60, 10, 5, 10, 1),
            ("T2", -666666666, 200, 50, 0, 0, 10, 8),
        ],
    )
    tracts_df = census.with_transit_dependency(
        census.compute_tract_indicators(acs_df), 100_000
    )
    assert_rows_equal(
        census.aggregate_tracts_to_ntas(tracts_df, overlaps, ntas),
        [
            ("N1", "One", 1, 25.0, 25.0, 40_000.0, 60.0, 50.0, 10.0),
            ("N2", None, 2, 275.0, 75.0, 40_000.0, 40.0, 50.0, 50.0),
            ("N3", "Empty", 0, 0.0, 0.0, None, None, None, None),
        ],
    )


def test_score_sensitivity_detects_stops_crossing_threshold(spark):
    rows = [("a", 2, 0, 0.75), ("b", 0, 4, 0.25), ("c", None, None, None)]
    scores_df = make_df(
        spark,
        "stop_id string, subway_count long, park_count long, composite_score double",
        rows,
    )
    assert_rows_equal(
        access.score_sensitivity(scores_df, {"subway_count": 3, "park_count": 1}, 0.5),
        [
            ("a", 0.75, 0.5, 0.25, False),
            ("b", 0.25, 0.5, -0.25, True),
            ("c", None, None, None, None),
        ],
    )


def test_walk_coverage_samples_tracts_smaller_than_grid_step(spark):
    grid_step = 1 / equity.SAMPLE_POINTS_PER_DEGREE
    rows = [
        ("four probes", True, 40, make_square_geojson(0, 2 * grid_step)),
        ("sliver", False, 7, make_square_geojson(0, grid_step / 9)),
        ("unmapped", None, 1),
    ]
    tracts_df = make_df(
        spark,
        "tract_id string, transit_dependent boolean, zero_vehicle_households long, geometry string",
        rows,
    )
    stops_df = make_df(
        spark, STOP_LOCATION_SCHEMA, [("corner", 1.0, 0.0), ("twin", 1.0, 1e-6)]
    )
    assert_rows_equal(
        equity.compute_walk_coverage(
            tracts_df, census.build_polygon_index(tracts_df, "tract_id"), stops_df, 100
        ),
        [
            ("four probes", True, 0.25, 30.0),
            ("sliver", False, 1.0, 0.0),
            ("unmapped", None, None, None),
        ],
    )


def test_frequencies_count_each_bus_once_per_observed_slot(spark):
    null_direction_row = (
        *make_position_row(4, 15)[:5],
        None,
        *make_position_row(4, 15)[6:],
    )
    rows = [
        make_position_row(1, 0),
        make_position_row(1, 0),
        make_position_row(2, 14.9, stop="1"),
        make_position_row(3, 1, bus="bus2"),
        null_direction_row,
    ]
    positions_df = history(
        spark,
        *rows,
        make_position_row(5, 600, bus=None),
        make_position_row(6, 615, stop="MTA_2"),
    )
    assert_rows_equal(
        service.stop_frequency(
            positions_df, make_df(spark, "stop_id string", zip("123"))
        ),
        [("1", 3, 0.75, "High"), ("2", 1, 0.25, "Medium"), ("3", 0, 0.0, "Low")],
    )
    expected_by_direction = [
        ("A", "0", "1", 2, 0.5),
        ("A", None, "1", 1, 0.25),
        ("A", "0", "2", 1, 0.25),
    ]
    assert_rows_equal(service.direction_frequency(positions_df), expected_by_direction)
    assert_rows_equal(service.compute_bunching(positions_df), [("A", 4, 2, 2, 0.5)])
    first_slot_df = positions.ingest_counts(positions_df).orderBy("slot_start").limit(1)
    assert_rows_equal(
        first_slot_df,
        [
            (
                "A",
                naive_timestamp_at(0),
                4,
                3,
                2,
                naive_timestamp_at(0),
                naive_timestamp_at(14.9),
            )
        ],
    )


def test_sighting_gaps_are_measured_between_slot_starts(spark):
    positions_df = history(
        spark,
        *(make_position_row(n, minute) for n, minute in enumerate([0, 1, 29, 45, 165])),
        make_position_row(9, 0, stop="2"),
    )
    assert_rows_equal(
        service.compute_sighting_gaps(positions_df),
        [("1", 4, 55.0, 30.0, 120), ("2", 1, None, None, None)],
    )


def test_stop_graph_links_stops_across_gap_of_exactly_thirty_minutes(spark):
    visits = [
        (0, "b"),
        (44, "a"),
        (45, "a"),
        (60, "b"),
        (105, "c"),
        (106, None),
        (120, "MTA_a"),
    ]
    rows = [make_position_row(minute, minute, stop=stop) for minute, stop in visits] + [
        make_position_row("other", 121, "B", stop="z")
    ]
    assert_rows_equal(
        network.stop_graph(history(spark, *rows, *rows)), [("a", "b", 2), ("a", "c", 1)]
    )


def test_redesign_compares_rates_with_inclusive_start_time(spark, dependency):
    minutes_by_stop = {
        "a": [0, 60, 75],
        "b": [0, 15, 90],
        "c": [15, 60, 75, 105],
        "d": [15],
        "g": [60],
    }
    positions_df = history(
        spark,
        *(
            make_position_row(0, minute, bus=stop, stop=stop)
            for stop, minutes in minutes_by_stop.items()
            for minute in minutes
        ),
    )
    changes_df = service.compare_periods(positions_df, timestamp_at(60))
    assert_rows_equal(
        changes_df,
        [
            ("a", 0.5, 0.5, 0.0, "unchanged"),
            ("b", 1.0, 0.25, -0.75, "decreased"),
            ("c", 0.5, 0.75, 0.25, "increased"),
            ("d", 0.5, 0.0, -0.5, "removed"),
            ("g", 0.0, 0.25, 0.25, "added"),
        ],
    )
    assert_rows_equal(
        equity.compute_redesign_impact(changes_df, dependency),
        [
            ("dependent", 3, 1, 1, 2 / 3, 0.5),
            ("not_dependent", 1, 0, 1, 0.5, 0.0),
            ("unknown", 1, 1, 0, 0.0, 0.25),
        ],
    )
    recommendations_df = recommendations.build_recommendations_table(
        {3: recommendations.find_redesign_losses(changes_df)}
    )
    message_template = (
        "Restore service at stop {}, which lost {:.4f} sightings per slot."
    )
    assert_rows_equal(
        recommendations_df,
        [
            (3, *loss, message_template.format(*loss))
            for loss in (("b", 0.75), ("d", 0.5))
        ],
    )


def test_frozen_gps_requires_full_hour_of_elapsed_time(spark):
    minutes_by_bus = {
        "short": [14, 30, 45, 60],
        "exact": [14, 30, 60, 74],
        "paused": [0, 15, 60, 75],
    }
    positions_df = history(
        spark,
        *(
            make_position_row(f"{bus}{minute}", minute, bus=bus)
            for bus, minutes in minutes_by_bus.items()
            for minute in minutes
        ),
    )
    assert_rows_equal(
        monitoring.frozen_buses(positions_df),
        [
            (
                "exact",
                naive_timestamp_at(14),
                naive_timestamp_at(74),
                "A",
                40.5,
                -73.5,
                4,
            )
        ],
    )


@pytest.fixture(scope="module")
def schedule(spark):
    trip_rows = [
        (trip_id, 0, "Q1", "Weekday", "0")
        for trip_id in ("t1", "t2", "t3", "t3", "idle")
    ] + [("lost", 0, "Q9"), (None, 0)]
    time_by_trip = {"t1": "23:30:00", "t2": "23:40:00", "t3": "24:30:00"}
    stop_time_rows = [
        (trip_id, 0, "1", time) for trip_id, time in time_by_trip.items()
    ] * 2 + [("t1", 0, "2", "soon"), ("ghost", 0, None)]
    routes_df = make_df(spark, "gtfs_routes", [("Q1", 0), (None, 0)])
    return (
        routes_df,
        make_df(spark, "gtfs_trips", trip_rows),
        make_df(spark, "gtfs_stop_times", stop_time_rows),
    )


def test_scheduled_headways_and_scheduled_vs_observed_comparison(spark, schedule):
    route_id = "MTABC_Q1"
    assert_rows_equal(
        timetable.scheduled_headways(*schedule, DEFAULTS.routes),
        [(route_id, "0", "1", "Weekday", 3, 1.0, 30.0, 50.0)],
    )
    positions_df = history(
        spark,
        make_position_row(1, 0, route_id),
        make_position_row(2, 0, route_id, stop="3"),
    )
    assert_rows_equal(
        service.scheduled_vs_observed(
            timetable.get_scheduled_stop_times(*schedule, DEFAULTS.routes), positions_df
        ),
        [
            (route_id, "1", 3, 1, "both"),
            (route_id, "2", 1, 0, "scheduled_only"),
            (route_id, "3", 0, 1, "observed_only"),
        ],
    )


def test_feed_checks_count_violating_rows(spark, schedule):
    violations_df = validation.check_feeds(
        *schedule, make_df(spark, "gtfs_stops", [("1", 0, 1), ("2", 1, 1)])
    )
    rules_violated_once = "route_id_null trip_key_null call_key_null trip_unknown_route call_unknown_trip call_unknown_stop"
    expected = dict.fromkeys(rules_violated_once.split(), 1) | {
        "trip_without_calls": 2,
        "stop_id_null": 0,
    }
    assert (
        dict(
            collect_sorted_rows(
                violations_df.filter("feed_rank = 0"), "rule_name", "violations"
            )
        )
        == expected
    )


def test_polling_health_accepts_any_parseable_response_and_marks_late_only_after_thirty_minutes(
    spark,
):
    polls = [
        ("A", 1, 31, 500, "{}"),
        ("A", 2, 32.5, 200, "{}"),
        ("B", 3.5, 4, 200, "{"),
        ("retired", 9, 99, 200, "{}"),
    ]
    rows = [
        (
            n,
            route_id,
            timestamp_at(polled_minute),
            timestamp_at(landed_minute),
            *response,
        )
        for n, (route_id, polled_minute, landed_minute, *response) in enumerate(polls)
    ]
    routes_df = make_df(
        spark,
        "stored_routes",
        [
            (route_id, None, route_id != "retired")
            for route_id in ("A", "B", "C", "retired")
        ],
    )
    health_df = monitoring.sweep_health(
        make_df(spark, "vehicle_responses", rows), routes_df
    )
    assert_rows_equal(health_df, [(naive_timestamp_at(0), 1, 1, 1, 1, 150.0)])


def test_enrich_positions_deduplicates_and_keeps_unmatched_rows(spark):
    positions_df = history(
        spark,
        make_position_row(1, 0),
        make_position_row(1, 0),
        make_position_row(2, 0, "B", stop="MTA_MTA_1"),
        make_position_row(3, 0, "C", stop=None),
    )
    routes_df = make_df(
        spark, "stored_routes", [("A", "z", True), ("A", "y", False), ("B", None, None)]
    )
    assert_rows_equal(
        positions.enrich_positions(
            positions_df,
            routes_df,
            make_df(spark, "stop_id string, stop_name string", [("1", "Main St")]),
        ),
        [
            ("1", "A", "active", "y", "1", True, "Main St"),
            ("2", "B", "inactive", None, "MTA_1", False, None),
            ("3", "C", "unknown", None, None, False, None),
        ],
    )


def test_position_on_boundary_is_assigned_to_first_tract_and_no_borough(spark, ntas):
    lon_bearing_pairs = [(0.005, 44.9), (0.005, 45.0), (0.01, 360.0), (0.015, 361.0)]
    rows = [
        make_position_row(n, 15 * n, lat=1.005, lon=lon, bearing=bearing)
        for n, (lon, bearing) in enumerate(lon_bearing_pairs)
    ]
    positions_df = history(
        spark, *rows, rows[0], make_position_row(9, 0, lat=0.0, lon=0.0)
    )
    tracts_df = ntas.withColumnRenamed("nta_code", "tract_id")
    tract_presence_df = presence.compute_tract_presence(
        positions_df, tracts_df, census.build_polygon_index(tracts_df, "tract_id")
    )
    assert_rows_equal(
        tract_presence_df, [("N1", 3, 1, 1, 3), ("N2", 1, 1, 1, 1), ("N3", 0, 0, 0, 0)]
    )
    borough_index = timetable.index_boroughs(
        make_df(
            spark,
            "borough_shapes",
            [
                (1, "West", make_square_geojson(0)),
                (2, "East", make_square_geojson(0.01)),
            ],
        )
    )
    assert_rows_equal(
        presence.route_borough_shares(positions_df, borough_index),
        [("A", "West", 2, 0.5), ("A", "East", 1, 0.25), ("A", None, 1, 0.25)],
    )
    expected_cells = [
        (1, 257, 2, 1, 1, 1, 0, 0),
        (2, 257, 1, 1, 1, 0, 0, 0),
        (3, 257, 1, 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(presence.build_heatmap_grid(positions_df), expected_cells)


def test_amenity_audit_and_bus_access(spark, ntas):
    recent_from = DEFAULTS.amenities_recent_from
    boundary_row = (
        1,
        "school",
        "{}",
        make_geojson("Point", [0.01, 1.005]),
        recent_from,
    )
    rows = [
        boundary_row,
        boundary_row,
        (2, "school", None, None, recent_from.replace(day=11)),
        (3, "park", None, make_square_geojson(5)),
    ]
    records_df = make_df(spark, "amenity_records", rows)
    audit_df = amenities.audit_layers(
        records_df, census.build_polygon_index(ntas, "nta_code"), recent_from
    )
    assert_rows_equal(audit_df, [("school", 2, 1, 1, 2), ("park", 1, 0, 0, 0)])
    stops_df = make_df(
        spark,
        STOP_LOCATION_SCHEMA,
        [
            (str(meters), 1.005 + meters / METERS_PER_DEGREE, 0.01)
            for meters in (1, 100, 399, 401)
        ],
    )
    stop_routes_df = make_df(
        spark, STOP_ROUTES.ddl, [("100", "A"), ("399", "A"), ("399", "B"), ("401", "C")]
    )
    bus_access_df = access.compute_bus_access(
        amenities.build_amenity_table(records_df), stops_df, stop_routes_df, 400
    )
    assert_rows_equal(
        bus_access_df, [(1, "school", 2, 2, 100.0), (3, "park", 0, 0, None)]
    )


def test_tied_needs_get_same_priority_rank(spark, dependency, overlay):
    tiers = [
        ("A", 1, "Low"),
        ("B", 0, "Low"),
        ("C", 1, "Low"),
        ("D", 1, "Low"),
        ("E", 9, "High"),
    ]
    stop_routes_df = make_df(
        spark, STOP_ROUTES.ddl, map(tuple, "aA bA aB cB aC dC dD eD aE".split())
    )
    tiers = make_df(
        spark, "route_id string, vehicle_count long, service_quality_tier string", tiers
    )
    ranked_routes_df = with_priority(
        recommendations.frequency_needs(tiers, stop_routes_df, dependency),
        "dependent_stops",
    )
    assert_rows_equal(
        ranked_routes_df, [("A", 1, 2, 1), ("B", 0, 2, 1), ("C", 1, 1, 3)]
    )
    scores_df = make_df(
        spark,
        PROXIMITY_SCORES.ddl,
        [("a", 0, 1, 0, 1, 1, 0), ("b", 0, 0), ("c", 1, 1, 1, 1, 1, 0)],
    )
    ranked_stops_df = with_priority(
        recommendations.access_needs(overlay, scores_df, 0.5), "shortfall"
    )
    assert_rows_equal(
        ranked_stops_df,
        [("a", "T1", 0.3, ["fqhc", "subway"], 1), ("c", "T1", 0.3, [], 1)],
    )


def test_route_is_interborough_only_if_an_outside_stop_has_geometry(spark, dependency):
    commute_rows = [
        ("T1", 90.0, "x"),
        ("T2", 80.0, "x"),
        ("T3", 70.0, "x"),
        ("unmapped", 60.0, None),
        ("median", 50.0, "x"),
    ]
    rows = commute_rows + [(f"low{n}", 1.0, "x") for n in range(4)]
    tracts_df = make_df(
        spark, "tract_id string, interborough_commute_pct double, geometry string", rows
    )
    stops_df = make_df(
        spark,
        STOPS.ddl,
        [{"stop_id": "x", "geometry": {"lon": 1.0, "lat": 1.0}}, {"stop_id": "y"}],
    )
    stop_routes_df = make_df(
        spark, STOP_ROUTES.ddl, map(tuple, "aA xA aB dB yB".split())
    )
    assert_rows_equal(
        recommendations.interborough_gaps(
            tracts_df, dependency, stop_routes_df, stops_df
        ),
        [("T2", 80.0, 1), ("T3", 70.0, 0)],
    )
