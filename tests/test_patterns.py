"""Tests that compare HDBSCAN, k-means, sketches and the forecast with exact results or held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import GroupedData

from fairstop.analysis.patterns import forecast_last_day, build_stop_profiles
from fairstop.functions.geometry import METERS_PER_DEGREE
from fairstop.operators.density.forest import LINK_SCHEMA, compute_tile_links
from fairstop.operators.density.hdbscan import hdbscan
from fairstop.operators.density.hierarchy import select_clusters
from fairstop.operators.density.tiles import assign_tiles
from fairstop.operators.kmeans import with_kmeans_cluster
from fairstop.plans import patterns, service
from fairstop.plans.sql import load_query
from fairstop.sources.inputs import read_input
from tests import brute_force
from tests.building import naive_timestamp_at, make_df, make_position_row
from tests.comparing import connect_duckdb, group_by_label, collect_sorted_rows


def get_actual_and_expected_labels(spark, offsets_m, *args, **kwargs):
    """Return the distributed and brute-force HDBSCAN labels for points given in meters north and east of an origin."""
    points = (
        (np.array([40.7, -73.8]) + np.array(offsets_m) / METERS_PER_DEGREE)
        .round(7)
        .tolist()
    )
    points_df = make_df(
        spark,
        "id int, latitude double, longitude double",
        [(n, *point) for n, point in enumerate(points)],
    )
    actual = [
        label
        for _, label in collect_sorted_rows(
            hdbscan(points_df, *args, **kwargs), "id", "cluster_id"
        )
    ]
    return actual, brute_force.hdbscan(points, *args)


def make_sites_df(spark, offsets_m):
    rows = [
        (site, 1, *point)
        for site, point in enumerate(
            np.array([40.7, -73.8]) + offsets_m / METERS_PER_DEGREE
        )
    ]
    return make_df(
        spark, "site long, size long, latitude double, longitude double", rows
    )


def assert_same_clusters(actual, expected):
    assert [label == -1 for label in actual] == [label == -1 for label in expected]
    assert group_by_label(enumerate(actual)) == group_by_label(enumerate(expected))


@pytest.mark.parametrize("links_per_task", [100_000, 150])
def test_hdbscan_matches_brute_force_across_many_tiles(spark, links_per_task):
    rng = np.random.default_rng(links_per_task)
    blobs = [
        rng.uniform(0, 1500, 2)
        + rng.normal(0, rng.uniform(8, 60), (rng.integers(10, 90), 2))
        for _ in range(14)
    ]
    duplicate_points = [
        np.repeat([[700.0, 700.0]], 300, axis=0),
        np.repeat([[9000.0, 0.0]], 8, axis=0),
    ]
    offsets_m = np.vstack([*blobs, *duplicate_points, rng.uniform(0, 1500, (900, 2))])
    actual, expected = get_actual_and_expected_labels(
        spark, offsets_m, 4, 8, 60, links_per_task=links_per_task
    )
    assert len(set(expected)) > 10
    assert_same_clusters(actual, expected)


def test_single_task_and_distributed_cluster_selection_match_with_tied_link_lengths(
    spark,
):
    rng = random.Random(1)
    sizes = rng.choices([1, 1, 1, 2, 7], k=6000)
    lengths = [1.0, 1.0, *(rng.uniform(1, 30) for _ in range(40))]
    edges = [
        (site, site - rng.randint(1, 3))
        for site in range(3, len(sizes))
        if rng.random() < 0.97
    ]
    links_df = make_df(
        spark,
        LINK_SCHEMA,
        [(a, b, rng.choice(lengths), sizes[a], sizes[b], 1.0, 1.0) for a, b in edges],
    )
    single_task_sites, single_task_labels = zip(
        *collect_sorted_rows(
            select_clusters(links_df, [], 5, links_per_task=len(edges))
        )
    )
    distributed_sites, distributed_labels = zip(
        *collect_sorted_rows(
            select_clusters(links_df, [~15, ~255], 5, links_per_task=40)
        )
    )
    assert distributed_sites == single_task_sites and len(set(single_task_labels)) > 500
    assert_same_clusters(distributed_labels, single_task_labels)


def test_skewed_tiles_and_regions_are_split_across_tasks(spark, monkeypatch):
    max_group_sizes = defaultdict(int)
    original_apply = GroupedData.applyInPandas

    def measure_and_apply(grouped, func, schema):
        sizes_df = grouped.count()
        max_group_sizes[sizes_df.columns[0]] = max(
            max_group_sizes[sizes_df.columns[0]],
            sizes_df.agg({"count": "max"}).first()[0] or 0,
        )
        return original_apply(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInPandas", measure_and_apply)
    rng = np.random.default_rng(2)
    blobs = [
        rng.uniform(0, 200, 2) + rng.normal(0, rng.uniform(1, 8), (150, 2))
        for _ in range(20)
    ]
    offsets_m = np.vstack([*blobs, rng.uniform(-2000, 2000, (300, 2))])
    unsplit_sizes_df = (
        assign_tiles(make_sites_df(spark, offsets_m), 240, 4, 20, len(offsets_m))
        .groupBy("tile")
        .count()
    )
    actual, expected = get_actual_and_expected_labels(
        spark, offsets_m, 4, 8, 20, links_per_task=300, sites_per_tile=300
    )
    assert (
        max_group_sizes["tile"]
        < len(offsets_m) / 2
        < unsplit_sizes_df.agg({"count": "max"}).first()[0]
        and max_group_sizes["region"] <= 300
    )
    assert len(set(expected)) > 10
    assert_same_clusters(actual, expected)


def test_splitting_dense_area_narrower_than_search_radius_preserves_spanning_forest(
    spark,
):
    sites_df = make_sites_df(
        spark, np.random.default_rng(3).uniform(0, 300, (30_000, 2))
    )

    def get_max_tile_size_and_links(sites_per_tile):
        tiles = [
            tile
            for _, tile in assign_tiles(sites_df, 3000, 1, 1000, sites_per_tile)
            .toArrow()
            .to_pandas()
            .groupby("tile")
        ]
        assert max(tile["own"].sum() for tile in tiles) <= sites_per_tile
        links_per_tile = (
            compute_tile_links(tile, 1, 5, 1000) for tile in tiles if tile["own"].any()
        )
        return max(map(len, tiles)), {
            link
            for tile_links in links_per_tile
            for link in zip(tile_links["src"], tile_links["dst"])
        }

    (unsplit_size, forest_links), (max_split_size, split_links) = map(
        get_max_tile_size_and_links, (30_000, 6000)
    )
    # In a dense area this small, a third of the sites lie on its boundary and are replicated to every tile.
    assert (
        unsplit_size == 30_000
        and max_split_size < 0.75 * unsplit_size
        and forest_links <= split_links
    )


def test_points_less_than_a_meter_apart_keep_distinct_coordinates(spark):
    actual, expected = get_actual_and_expected_labels(
        spark, [[0.1, 0.0]] * 3 + [[0.35, 0.0]] * 3 + [[10.2, 0.0]], 3, 5, 10
    )
    assert_same_clusters(actual, expected)
    assert -1 not in actual


def test_hdbscan_finds_two_blobs_and_labels_outlier_as_noise(spark):
    blob = np.random.default_rng(0).normal(0, 10, (6, 2))
    actual, expected = get_actual_and_expected_labels(
        spark, np.vstack([blob, blob + (500, 0), [[5000, 0]]]), 5, 5, 1000
    )
    assert_same_clusters(actual, expected)
    assert sorted(Counter(actual).values()) == [1, 6, 6] and actual[-1] == -1


def test_too_few_points_are_all_noise(spark):
    points_df = make_df(
        spark, "latitude double, longitude double", [(1.0, 1.0), (1.0, 1.0001)]
    )
    assert collect_sorted_rows(hdbscan(points_df, 5, 5, 1000), "cluster_id") == [
        (-1,),
        (-1,),
    ]


@pytest.mark.parametrize(
    ("plan", "points", "parameters"),
    [
        (
            patterns.hdbscan_stops,
            "SELECT stop_id, latitude, longitude FROM ({feed_stops}) WHERE located",
            (5, 5, 1000),
        ),
        (
            patterns.hdbscan_positions,
            "SELECT DISTINCT position_id, latitude, longitude FROM ({observations}) WHERE has_fix",
            (10, 50, 100),
        ),
    ],
    ids=["stops", "positions"],
)
def test_hdbscan_plans_agree_with_brute_force(
    spark, data_dir, plan, points, parameters
):
    sql = points.format(
        feed_stops=load_query("feed_stops"), observations=load_query("observations")
    )
    point_rows = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    ids, actual = zip(*collect_sorted_rows(plan(spark, data_dir)))
    assert list(ids) == [row[0] for row in point_rows]
    assert (
        min(size for label, size in Counter(actual).items() if label != -1)
        >= parameters[1]
    )
    expected = brute_force.hdbscan([row[1:] for row in point_rows], *parameters)
    assert brute_force.adjusted_rand_index(actual, expected) > 0.999


def test_profile_clustering_cost_is_close_to_best_of_ten_kmeans_runs(spark, data_dir):
    profiles = collect_sorted_rows(
        build_stop_profiles(read_input(spark, data_dir, "vehicle_positions"))
    )
    clusters = collect_sorted_rows(patterns.stop_profile_clusters(spark, data_dir))
    assert [row[:2] for row in clusters] == [row[:2] for row in profiles]
    points = np.array([row[2] for row in profiles])
    labels = np.array([row[2] for row in clusters])
    assert set(labels) == {0, 1, 2, 3} and np.allclose(points.sum(axis=1), 1)
    best_cost = min(brute_force.kmeans_cost(points, 4, seed) for seed in range(10))
    assert brute_force.clustering_cost(points, labels) <= 1.05 * best_cost
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_kmeans_handles_fewer_distinct_profiles_than_clusters(spark):
    profiles_df = make_df(
        spark,
        "id int, shares array<double>",
        enumerate([[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]]),
    )
    assert collect_sorted_rows(
        with_kmeans_cluster(profiles_df, "shares", 4), "id", "cluster_id"
    ) == [(0, 1), (1, 0), (2, 1)]


def test_forecast_beats_route_mean_baseline_on_held_out_day(spark, data_dir):
    sightings_sql = f"""SELECT DISTINCT route_id, vehicle_id, slot
                    FROM ({load_query("observations")}) WHERE vehicle_id IS NOT NULL"""
    sightings = [
        (route, slot.replace(minute=0))
        for route, _, slot in connect_duckdb(data_dir).sql(sightings_sql).fetchall()
    ]
    rows = collect_sorted_rows(patterns.forecast_route_activity(spark, data_dir))
    first_day = min(hour for _, hour in sightings).date()
    last_day = max(hour for _, hour in sightings).date()
    hourly_counts = Counter(sightings)
    train_counts = Counter(route for route, hour in sightings if hour.date() < last_day)
    assert len(rows) == 24 * len(train_counts) and all(
        actual == hourly_counts[route, hour] for route, hour, actual, _ in rows
    )
    baseline_error = sum(
        abs(actual - train_counts[route] / (24 * (last_day - first_day).days))
        for route, _, actual, _ in rows
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in rows)
        <= 0.9 * baseline_error
    )


def test_forecast_ignores_held_out_day_and_outages(spark):
    train_rows = [
        make_position_row(f"p{slot}", 15 * slot)
        for slot in range(96)
        if not 40 <= slot < 46
    ]
    quiet_rows = train_rows + [make_position_row("last", 1500)]
    busy_rows = train_rows + [
        make_position_row(f"n{n}", 1500 + n, route=route, bus=f"bus{n}")
        for n, route in enumerate("AAAB")
    ]
    forecasts = [
        collect_sorted_rows(
            forecast_last_day(make_df(spark, "vehicle_positions", rows), "UTC")
        )
        for rows in (quiet_rows, busy_rows)
    ]
    for forecast, actual in zip(forecasts, (1, 3)):
        assert [row[:3] for row in forecast] == [
            ("A", naive_timestamp_at(1440 + 60 * h), actual * (h == 1))
            for h in range(24)
        ]
        assert [row[3] for row in forecast] == pytest.approx([4.0] * 24)


def test_fleet_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""SELECT route_id, collected_at::DATE, count(DISTINCT vehicle_id) FROM ({load_query("observations")})
                WHERE vehicle_id IS NOT NULL GROUP BY CUBE (1, 2)"""
    exact_counts = {
        (route, day): count
        for route, day, count in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    }
    rows = collect_sorted_rows(service.approx_fleet_counts(spark, data_dir))
    assert len(rows) == len(exact_counts)
    for level, route, day, estimate in rows:
        assert level == (
            ("route_day" if day else "route") if route else ("day" if day else "all")
        )
        assert abs(estimate - exact_counts[route, day]) <= max(
            2, 0.05 * exact_counts[route, day]
        )


def test_gap_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""SELECT route_id, (at_us - lag(at_us) OVER (PARTITION BY route_id, stop_id ORDER BY slot)) / 1e6 AS gap
                FROM (SELECT route_id, stop_id, slot, min(epoch_us(collected_at)) AS at_us
                      FROM ({load_query("approaches")}) GROUP BY ALL)
                QUALIFY gap IS NOT NULL ORDER BY gap"""
    gaps_by_route = defaultdict(list)
    for route, gap in connect_duckdb(data_dir).sql(exact_sql).fetchall():
        gaps_by_route[route].append(gap)
    rows = collect_sorted_rows(service.approx_gap_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        route: len(gaps) for route, gaps in gaps_by_route.items()
    }
    for route, count, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((q - 0.005) * count))
            max_rank = min(count, math.ceil((q + 0.005) * count) + 1)
            assert (
                gaps_by_route[route][min_rank - 1]
                <= estimate
                <= gaps_by_route[route][max_rank - 1]
            )


def test_daily_tier_thresholds_are_close_to_terciles(spark, data_dir):
    exact_sql = f"""SELECT slot::DATE, stop_id, count(DISTINCT (vehicle_id, slot))
                FROM ({load_query("approaches")}) GROUP BY ALL"""
    rows = collect_sorted_rows(service.approx_daily_stop_tiers(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        connect_duckdb(data_dir).sql(exact_sql).fetchall()
    )
    for _, _, sightings, low, high, tier in rows:
        assert tier == (
            "Low" if sightings <= low else "Medium" if sightings <= high else "High"
        )
    for day, *thresholds in {(row[0], row[3], row[4]) for row in rows}:
        counts = np.array([row[2] for row in rows if row[0] == day])
        for q, threshold in zip((1 / 3, 2 / 3), thresholds):
            assert (
                threshold in counts
                and (counts < threshold).mean() <= q + 0.01
                and (counts <= threshold).mean() >= q - 0.01
            )


def test_tile_shuffle_excludes_coordinate_columns(spark, monkeypatch):
    df_class = type(spark.range(0))
    shuffled_columns = []
    original_repartition = df_class.repartition

    def record_and_repartition(df, *args):
        shuffled_columns.extend(df.columns)
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartition", record_and_repartition)
    offsets_m = [(start + 3 * step, 0) for start in (0, 5000) for step in range(8)] + [
        (2500, 0)
    ]
    assert_same_clusters(*get_actual_and_expected_labels(spark, offsets_m, 3, 5, 100.0))
    assert "tile" in shuffled_columns and not {
        "x",
        "y",
        "z",
        "latitude",
        "longitude",
    } & set(shuffled_columns)
