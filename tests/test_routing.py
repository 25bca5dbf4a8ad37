"""Tests for walking and bus routing against brute-force searches from each stop. Streets and trips are synthetic."""

import heapq
import itertools
import math
import random
from collections import defaultdict
from datetime import date

import pytest

from fairstop.analysis import delivery, journeys, walking
from fairstop.analysis.amenities import LAYERS
from fairstop.analysis.recommendations import SCORED_SERVICES
from fairstop.functions.geometry import METERS_PER_DEGREE
from fairstop.plans import access
from fairstop.plans.sql import load_query
from fairstop.schemas import AMENITIES
from tests.building import make_df, make_position_row
from tests.comparing import assert_rows_equal, connect_duckdb

STOP_TIMES_SCHEMA = "feed_rank int, trip_id string, stop_id string, sequence long, arrival int, departure int"


def brute_force_walks(access_legs, edges, egress_legs):
    """Yield the expected rows of `compute_walk_access` by running Dijkstra's algorithm from each stop.

    `access_legs` is {stop: [(node, meters)]} and `egress_legs` holds (node, amenity, layer, meters) tuples.
    """
    adjacency = defaultdict(list)
    for src, dst, meters in edges:
        adjacency[src].append((dst, meters))
        adjacency[dst].append((src, meters))
    for stop, legs in access_legs.items():
        distances, queue = {}, sorted(
            (meters, node) for node, meters in legs if node in adjacency
        )
        while queue:
            meters, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = meters
                for neighbour, edge_meters in adjacency[node]:
                    heapq.heappush(queue, (meters + edge_meters, neighbour))
        for layer in LAYERS:
            walks = [
                (distances[node] + leg_meters, amenity)
                for node, amenity, amenity_layer, leg_meters in egress_legs
                if amenity_layer == layer and node in distances
            ]
            yield stop, layer, min(walks, default=[None])[0], len(
                {amenity for meters, amenity in walks if meters <= 400}
            )


def brute_force_journeys(stop_times, stops, targets, layers, start_time):
    stop_times_by_trip = defaultdict(list)
    for feed, trip, *stop_time in stop_times:
        stop_times_by_trip[feed, trip].append(stop_time)
    rides_by_stop = defaultdict(list)
    for trip_stop_times in stop_times_by_trip.values():
        for (from_stop, from_sequence, _, departure), (
            to_stop,
            to_sequence,
            arrival,
            _,
        ) in itertools.product(trip_stop_times, repeat=2):
            if from_sequence < to_sequence and start_time <= departure <= arrival:
                rides_by_stop[from_stop].append((departure, to_stop, arrival))
    for origin in stops:
        earliest, frontier = {origin: (start_time, 0)}, {origin: start_time}
        for ride_count in itertools.count(1):
            candidates = [
                (arrival, to_stop)
                for stop, time in frontier.items()
                for departure, to_stop, arrival in rides_by_stop[stop]
                if departure >= time
            ]
            frontier = {
                to_stop: arrival
                for arrival, to_stop in sorted(candidates, reverse=True)
                if arrival < earliest.get(to_stop, [math.inf])[0]
            }
            earliest |= {
                to_stop: (arrival, ride_count) for to_stop, arrival in frontier.items()
            }
            if not frontier:
                break
        for layer in layers:
            target_arrival, ride_count = min(
                (earliest[stop] for stop in earliest if (stop, layer) in targets),
                default=(None, None),
            )
            yield origin, layer, target_arrival and target_arrival - start_time, ride_count


@pytest.mark.parametrize("tiles", [{}, {"tile_meters": 1500, "nodes_per_tile": 3}])
def test_walk_access_detours_around_unwalkable_segments(spark, tiles):
    def to_degrees(meters):
        return meters / METERS_PER_DEGREE

    nodes = [
        (1, 0.0, 0.0),
        (2, 0.0, to_degrees(350)),
        (3, to_degrees(2000), 0.0),
        (4, 0.0, to_degrees(-320)),
        (5, 95.0, 0.0),
    ]
    unwalkable_edges = [
        (1, 2, "expressway", 350),
        (1, 2, "street", 0),
        (1, 5, "street", 1),
        (5, 2, "street", 1),
        (1, None, None, 1),
    ]
    edges = [
        (1, 3, "street", 2000),
        (2, 3, None, 2100),
        (4, 1, "footpath", 400),
        (1, 4, "street", 900),
        *unwalkable_edges,
    ]
    segments_df = make_df(
        spark,
        "street_segments",
        [(segment_id, *edge) for segment_id, edge in enumerate(edges)] * 2,
    )
    amenity_offsets = [
        ("school", 450),
        ("library", -320),
        ("library", -320),
        ("library", -321),
        ("park", 501),
    ]
    amenities = [
        (n, layer, None, "Point", {"lon": to_degrees(x), "lat": 0.0}, None)
        for n, (layer, x) in enumerate(amenity_offsets)
    ]
    stops = [("a", 0.0, 0.0), ("off the streets", 1.0, 1.0), ("unlocated", None, 0.0)]
    walk_access_df = walking.compute_walk_access(
        make_df(spark, "stop_id string, latitude double, longitude double", stops),
        make_df(spark, AMENITIES.ddl, amenities),
        walking.build_walkways(
            make_df(spark, "street_nodes", nodes), segments_df, **tiles
        ),
        meters=400,
        leg_meters=150,
    )
    expected_access = {("a", "school"): (4200.0, 0), ("a", "library"): (400.0, 2)}
    assert_rows_equal(
        walk_access_df,
        [
            (*key, *expected_access.get(key, (None, 0)))
            for key in itertools.product(["a", stops[1][0]], LAYERS)
        ],
    )


def test_street_walk_access_matches_brute_force(spark, tiny_data_dir):
    conn = connect_duckdb(tiny_data_dir)
    conn.sql(
        "CREATE TABLE nodes AS FROM street_nodes WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    edges = """SELECT from_node, to_node, meters FROM street_segments
              WHERE meters > 0 AND kind IS DISTINCT FROM 'expressway'
                AND from_node IN (SELECT node_id FROM nodes) AND to_node IN (SELECT node_id FROM nodes)"""
    access_legs_sql = f"""SELECT stop_id, coalesce(list((node_id, meters)) FILTER (meters <= 150), []) FROM (
                    SELECT stop_id, node_id, 2 * 6371008.8 * asin(sqrt(pow(sin(radians(n.latitude - s.latitude) / 2), 2)
                           + cos(radians(n.latitude)) * cos(radians(s.latitude))
                           * pow(sin(radians(n.longitude - s.longitude) / 2), 2))) AS meters
                    FROM ({load_query("served_stops")}) s, nodes n WHERE located) GROUP BY ALL"""
    access_legs = dict(conn.sql(access_legs_sql).fetchall())
    edges = conn.sql(edges).fetchall()
    conn.sql(
        """CREATE OR REPLACE VIEW gtfs_stops AS
           SELECT node_id::VARCHAR AS stop_id, 0 AS feed_rank, node_id AS line_no, '' AS stop_name,
                  latitude::VARCHAR AS stop_lat, longitude::VARCHAR AS stop_lon FROM nodes"""
    )
    egress_legs_sql = f"SELECT stop_id::BIGINT, * EXCLUDE stop_id FROM ({load_query('amenity_distances')}) WHERE meters <= 150"
    expected = list(
        brute_force_walks(access_legs, edges, conn.sql(egress_legs_sql).fetchall())
    )
    assert any(row[3] for row in expected)
    assert_rows_equal(access.street_walk_access(spark, tiny_data_dir), expected)


def test_journeys_match_brute_force_with_ties_and_non_monotonic_times(spark):
    rng = random.Random(3)
    stops = [f"s{n}" for n in range(60)]
    stop_times = set()
    for trip in range(90):
        time = rng.randint(0, 60)
        sequence = rng.randint(-2, 8)
        for stop in rng.choices(stops, k=rng.randint(1, 7)):
            time += rng.randint(-9 if trip % 3 == 0 else 1, 6)
            sequence += rng.choice([0, 1, 1, 1, 5])
            stop_times.add(
                (
                    trip % 2,
                    str(trip // 2),
                    stop,
                    sequence,
                    time,
                    time + rng.randint(-1, 1),
                )
            )
    targets = {("s0", "park"), ("s1", "park"), ("s2", "school")}
    expected = list(
        brute_force_journeys(
            stop_times, stops, targets, ["park", "school", "subway"], 10
        )
    )
    input_dfs = make_df(spark, "stop_id string", zip(stops)), make_df(
        spark, "stop_id string, layer string", targets
    )
    assert {row[3] for row in expected} >= {None, 0, 1, 2, 3}
    assert_rows_equal(
        journeys.compute_travel_times(
            make_df(spark, STOP_TIMES_SCHEMA, stop_times),
            *input_dfs,
            ["park", "school", "subway"],
            10,
        ),
        expected,
    )


def test_travel_time_to_services_matches_brute_force(spark, tiny_data_dir):
    conn = connect_duckdb(tiny_data_dir)
    stop_times_sql = f"""SELECT DISTINCT c.feed_rank, c.trip_id, stop_id, try_cast(stop_sequence AS BIGINT),
                       epoch(try_cast(arrival_time AS INTERVAL))::INT, epoch(try_cast(departure_time AS INTERVAL))::INT
                FROM ({load_query("selected_routes")}) r
                JOIN gtfs_trips t ON t.route_id = r.timetable_id AND t.feed_rank = r.feed_rank
                JOIN gtfs_stop_times c ON c.trip_id = t.trip_id AND c.feed_rank = t.feed_rank
                WHERE service_id = 'Weekday'"""
    stops = {
        row[0]
        for row in conn.sql(
            f"SELECT stop_id FROM ({load_query('served_stops')})"
        ).fetchall()
    }
    targets = set(
        conn.sql(
            f"SELECT stop_id, layer FROM ({load_query('stop_amenity_pairs')})"
        ).fetchall()
    )
    valid_stop_times = [
        row
        for row in conn.sql(stop_times_sql).fetchall()
        if None not in row and row[2] in stops
    ]
    expected = brute_force_journeys(
        valid_stop_times, stops, targets, SCORED_SERVICES, 8 * 3600
    )
    assert_rows_equal(access.travel_time_to_services(spark, tiny_data_dir), expected)


def test_service_day_starts_at_noon_minus_12h_and_extends_past_midnight(spark):
    # DST starts in New York on this Sunday, so its service day begins at 04:00 UTC (Saturday evening local time).
    sunday_offset_minutes = 4 * 1440
    times_by_trip = {
        "late": ["23:00:00", "24:15:00", "bad"],
        "early": ["00:00:01", "01:20:00"],
        "idle": ["00:00:00", "47:00:00"],
    }
    service_by_trip = {"late": "Saturday", "early": "Sunday", "idle": "Weekday"}
    trips_df = make_df(
        spark,
        "gtfs_trips",
        [(trip, 0, "A", service) for trip, service in service_by_trip.items()] * 2,
    )
    stop_times_df = make_df(
        spark,
        "gtfs_stop_times",
        [
            (trip, 0, None, time)
            for trip, times in times_by_trip.items()
            for time in times
        ],
    )
    position_rows = [
        make_position_row(1, sunday_offset_minutes + 240, bus=None),
        *(
            make_position_row(bus, sunday_offset_minutes + 315, bus=bus)
            for bus in "xyz"
        ),
    ]
    positions_df = make_df(
        spark,
        "vehicle_positions",
        [
            *position_rows,
            make_position_row(2, sunday_offset_minutes + 300),
            make_position_row(3, sunday_offset_minutes + 300, "B"),
        ],
    )
    assert_rows_equal(
        delivery.compute_daily_delivery(
            trips_df, stop_times_df, positions_df, "America/New_York"
        ),
        [
            ("A", date(2026, 3, 7), 1, 0, 0, 0.0),
            ("A", date(2026, 3, 8), 3, 4, 2, 2 / 3),
            ("B", date(2026, 3, 8), 0, 1, 0, None),
        ],
    )


def test_later_iterations_prune_trips_that_cannot_improve_arrival(spark, monkeypatch):
    scanned_row_counts = []
    original_boardings = journeys._boardings

    def spy_boardings(stop_times_df, *args):
        scanned_row_counts.append(stop_times_df.count())
        return original_boardings(stop_times_df, *args)

    monkeypatch.setattr(journeys, "_boardings", spy_boardings)
    connected_stop_times = [
        (0, f"t{n}", f"s{n + seq}", seq, 10 * n + seq, 10 * n + seq)
        for n in range(3)
        for seq in (0, 1)
    ]
    disconnected_stop_times = [
        (0, f"u{n}", f"far{seq}", seq, n + seq, n + seq)
        for n in range(20)
        for seq in (0, 1)
    ]
    stops_df = make_df(
        spark,
        "stop_id string",
        [("s0",), ("s1",), ("s2",), ("s3",), ("far0",), ("far1",)],
    )
    targets_df = make_df(spark, "stop_id string, layer string", [("s3", "park")])
    travel_times_df = journeys.compute_travel_times(
        make_df(
            spark, STOP_TIMES_SCHEMA, connected_stop_times + disconnected_stop_times
        ),
        stops_df,
        targets_df,
        ["park"],
        0,
    )
    expected = [
        ("s0", 21, 3),
        ("s1", 21, 2),
        ("s2", 21, 1),
        ("s3", 0, 0),
        ("far0", None, None),
        ("far1", None, None),
    ]
    assert_rows_equal(travel_times_df.drop("layer"), expected)
    assert max(scanned_row_counts) <= 4
