"""Tests that compare the distributed graph algorithms with sequential reference implementations."""

import random
from itertools import combinations, pairwise

import pytest

from fairstop.analysis import communities
from fairstop.operators.graph.communities import CommunitySearch
from fairstop.operators.graph.components import connected_components
from fairstop.operators.graph.hops import hops_to_targets
from fairstop.operators.graph.levels import Level
from fairstop.operators.graph.pagerank import pagerank
from fairstop.plans import network
from fairstop.plans.sql import load_query
from tests import brute_force
from tests.building import make_df
from tests.comparing import (
    assert_rows_equal,
    connect_duckdb,
    group_by_label,
    collect_sorted_rows,
)

EDGE_SCHEMA = "src string, dst string, weight long"
TRIANGLE_EDGES = [(a, b, 1) for a, b in ("ab", "bc", "ac", "cd", "de", "ef", "df")]


@pytest.fixture(scope="module")
def stop_edges(data_dir):
    return connect_duckdb(data_dir).sql(load_query("stop_graph")).fetchall()


def assert_valid_communities(edges, labels, must_be_connected):
    assert set(labels) == {node for edge in edges for node in edge[:2]}
    assert (
        brute_force.modularity(edges, labels)
        >= brute_force.modularity(edges, brute_force.louvain(edges)) - 0.03
    )
    assert brute_force.best_merge_gain(edges, labels) <= 0.001
    clusters = group_by_label(labels.items())
    components = brute_force.components(edges)
    assert all(
        any(cluster <= component for component in components) for cluster in clusters
    )
    if must_be_connected:
        internal_edges = [(a, b) for a, b, _ in edges if labels[a] == labels[b]] + [
            (node, node) for node in labels
        ]
        assert brute_force.components(internal_edges) == clusters


@pytest.mark.parametrize("edges_per_task", [0, 100_000])
def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, edges_per_task
):
    chain = list(pairwise(map(str, range(300))))
    edges = (
        chain
        + chain[:5]
        + [("hub", f"spoke{n}") for n in range(200)]
        + [("lone", "lone"), ("é", "東")]
    )
    components_df = connected_components(
        make_df(spark, "src string, dst string", edges), edges_per_task
    )
    assert group_by_label(collect_sorted_rows(components_df)) == brute_force.components(
        edges
    )


def test_pagerank_matches_exact_solution_with_sharded_hub(spark):
    edges = (
        TRIANGLE_EDGES
        + [("hub", f"spoke{n}", n + 1) for n in range(60)]
        + [("x", "y", 1000)]
    )
    scores = dict(
        collect_sorted_rows(
            pagerank(make_df(spark, EDGE_SCHEMA, edges), arcs_per_shard=7),
            "node",
            "score",
        )
    )
    assert scores == pytest.approx(brute_force.pagerank(edges), rel=1e-8, abs=0)


def test_transit_hubs_match_exact_pagerank(spark, data_dir, stop_edges):
    hubs = collect_sorted_rows(network.transit_hubs(spark, data_dir))
    assert {stop: score for stop, _, _, score in hubs} == pytest.approx(
        brute_force.pagerank(stop_edges), rel=1e-8
    )
    for stop, degree, strength, _ in hubs:
        weights = [weight for a, b, weight in stop_edges if stop in (a, b)]
        assert (degree, strength) == (len(weights), sum(weights))


def test_hops_to_targets_follows_chain_of_transfers(spark):
    stop_lines = [(stop, f"line{n}") for n in range(5) for stop in (n, n + 1)] + [
        (1, "loop"),
        (2, "loop"),
        (9, "island"),
    ]
    memberships_df = make_df(spark, "stop int, line string", stop_lines)
    assert_rows_equal(
        hops_to_targets(
            memberships_df, "stop", "line", make_df(spark, "stop int", [(0,)])
        ),
        [(n, n) for n in range(6)],
    )
    assert_rows_equal(
        hops_to_targets(memberships_df, "stop", "line", make_df(spark, "stop int", [])),
        [],
    )


def test_two_bridged_triangles_form_two_communities(spark):
    served_stops_df = make_df(spark, "stop_id string", [(stop,) for stop in "abcdefgh"])
    result = communities.compare_methods(
        make_df(spark, EDGE_SCHEMA, TRIANGLE_EDGES), served_stops_df, margin=0.05
    )
    assert group_by_label(
        collect_sorted_rows(result.primary(), "stop_id", "cluster_id")
    ) == {frozenset("abc"), frozenset("def")}
    assert_rows_equal(
        result.quality,
        [("leiden", 2, 5 / 14, 0.75, False), ("louvain", 2, 5 / 14, 0.75, True)],
    )


@pytest.mark.parametrize("method", communities.METHODS)
def test_converges_with_multiple_partitioned_levels_and_hub_larger_than_block(
    spark, method, monkeypatch
):
    unsettled_counts, original_move = [], Level.move

    def move_and_count_unsettled(*args, **kwargs):
        assignments_df = original_move(*args, **kwargs)
        unsettled_counts.append(assignments_df.filter("unsettled").count())
        return assignments_df

    monkeypatch.setattr(Level, "move", move_and_count_unsettled)
    rng = random.Random(5)
    groups = [[f"{group}-{n}" for n in range(9)] for group in range(25)]
    internal_edges = [
        (a, b, rng.randint(2, 6))
        for group in groups
        for a, b in combinations(group, 2)
        if rng.random() < 0.7
    ]
    bridge_edges = [(rng.choice(a), rng.choice(b), 1) for a, b in pairwise(groups)]
    edges = (
        internal_edges
        + bridge_edges
        + [("hub", node, 1) for group in groups for node in group]
        + [("far", "away", 1)]
    )
    search = CommunitySearch.start(
        make_df(spark, EDGE_SCHEMA, edges), arcs_per_block=100
    )
    labels = dict(collect_sorted_rows(communities.METHODS[method](search)))
    assert_valid_communities(edges, labels, must_be_connected=method == "leiden")
    assert len(unsettled_counts) >= 2 and not any(unsettled_counts)


def test_stop_communities_are_valid_deterministic_and_persisted(
    spark, data_dir, stop_edges, tmp_path
):
    rows = collect_sorted_rows(
        network.primary_clustering(spark, data_dir, str(tmp_path))
    )
    shuffled_df = make_df(
        spark, EDGE_SCHEMA, random.Random(0).sample(stop_edges, len(stop_edges))
    ).repartition(5)
    for method in communities.METHODS:
        method_rows = [row for row in rows if row[0] == method]
        labels = {stop: cluster for _, stop, cluster, *_ in method_rows}
        assert_valid_communities(
            stop_edges, labels, must_be_connected=method == "leiden"
        )
        assert [row[3] for row in method_rows] == pytest.approx(
            [brute_force.modularity(stop_edges, labels)] * len(method_rows)
        )
        assert (
            dict(
                collect_sorted_rows(communities.detect_communities(shuffled_df, method))
            )
            == labels
        )
    primary_rows = [
        (stop, cluster, method)
        for method, stop, cluster, *_, is_primary in rows
        if is_primary
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "stop_clusters")), primary_rows)
    assert spark.read.parquet(str(tmp_path / "clustering_quality")).count() == 2


@pytest.mark.parametrize(
    ("coverage", "primary"), [(0.76, "leiden"), (0.75, "louvain"), (0.2, "louvain")]
)
def test_leiden_is_primary_only_when_coverage_gain_exceeds_margin(
    spark, coverage, primary
):
    quality_df = make_df(
        spark,
        "method string, coverage double",
        [("leiden", coverage), ("louvain", 0.7)],
    )
    assert collect_sorted_rows(
        communities.select_primary_method(quality_df, 0.05).filter("is_primary"),
        "method",
    ) == [(primary,)]


def test_cluster_summary_is_consistent_with_member_lists(spark, tiny_data_dir):
    conn = connect_duckdb(tiny_data_dir)
    edges = conn.sql(load_query("stop_graph")).fetchall()
    sightings = conn.sql(
        f"SELECT DISTINCT stop_id, vehicle_id, slot FROM ({load_query('approaches')})"
    ).fetchall()
    n_slots = len(
        conn.sql(f"SELECT DISTINCT slot FROM ({load_query('observations')})").fetchall()
    )
    summary = collect_sorted_rows(network.cluster_summary(spark, tiny_data_dir))
    assert_valid_communities(
        edges,
        {stop: row[0] for row in summary for stop in row[1]},
        must_be_connected=False,
    )
    for _, stops, count, mean, tier in summary:
        assert stops == sorted(stops) and count == len(stops)
        assert mean == pytest.approx(
            sum(row[0] in stops for row in sightings) / n_slots / count
        )
        percent_rank = sum(row[3] < mean for row in summary) / (len(summary) - 1)
        assert tier == (
            "Low"
            if percent_rank < 1 / 3
            else "Medium" if percent_rank < 2 / 3 else "High"
        )


def test_tracking_classifies_every_community_transition(spark):
    def make_clusters_df(**stops_by_cluster):
        rows = [
            (stop, cluster_id)
            for cluster_id, stops in stops_by_cluster.items()
            for stop in stops
        ]
        return make_df(spark, "stop_id string, cluster_id string", rows)

    before_df = make_clusters_df(
        stays="abcd", splits="efgh", left="ij", right="kl", goes="mn"
    )
    after_df = make_clusters_df(
        stayed="abcz", half="ef", rest="gh", joined="ijkl", new="xy"
    )
    assert_rows_equal(
        communities.track(before_df, after_df).select(
            "cluster_before", "cluster_after", "fate", "jaccard"
        ),
        [
            ("stays", "stayed", "persisted", 0.6),
            ("splits", "half", "split", 0.5),
            ("splits", "rest", "split", 0.5),
            ("left", "joined", "merged", 0.5),
            ("right", "joined", "merged", 0.5),
            ("goes", None, "vanished", 0.0),
            (None, "new", "emerged", 0.0),
        ],
    )


def test_most_communities_are_matched_across_redesign(spark, tiny_data_dir):
    transitions = [
        transition
        for transition, in collect_sorted_rows(
            network.track_communities(spark, tiny_data_dir), "fate"
        )
    ]
    assert (
        sum(transition not in ("vanished", "emerged") for transition in transitions)
        > len(transitions) / 2
    )
