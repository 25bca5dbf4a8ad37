"""Tests for how much data community detection sweeps process and shuffle, using synthetic graphs."""

from itertools import combinations

import pandas as pd
import pytest

from fairstop.operators.graph import blocks, levels
from fairstop.operators.graph.communities import CommunitySearch
from fairstop.operators.graph.edges import to_symmetric_arcs
from fairstop.operators.graph.levels import Level
from tests.building import make_df
from tests.comparing import group_by_label, collect_sorted_rows

CLIQUES = [[f"{group}-{n}" for n in range(6)] for group in range(12)]
BRIDGES = [
    (clique[0], CLIQUES[index - 1][1], 1) for index, clique in enumerate(CLIQUES)
]
EDGES = [(a, b, 5) for clique in CLIQUES for a, b in combinations(clique, 2)] + BRIDGES


def make_level(spark, edges, arcs_per_block=200):
    arcs = to_symmetric_arcs(
        make_df(spark, "src string, dst string, weight long", edges)
    )
    return Level(
        arcs,
        2 * len(edges),
        2 * sum(weight for *_, weight in edges),
        1.0,
        arcs_per_block,
    )


@pytest.fixture(scope="module")
def ring(spark):
    """Return a community search on a multi-block ring of cliques and the row count shuffled by each sweep."""
    edges_df = make_df(spark, "src string, dst string, weight long", EDGES)
    shuffle_counts = []
    original_repartition = type(edges_df).repartitionById

    def count_and_repartition(df, *args):
        shuffle_counts.append(df.count())
        return original_repartition(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(edges_df), "repartitionById", count_and_repartition)
        return CommunitySearch.start(edges_df, arcs_per_block=200), shuffle_counts


@pytest.fixture
def deals(spark, monkeypatch):
    """Record the input row count of every `repartitionById` call made during the test."""
    df_class = type(spark.range(0))
    shuffle_counts = []
    original_repartition = df_class.repartitionById

    def count_and_repartition(df, *args):
        shuffle_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionById", count_and_repartition)
    return shuffle_counts


def test_sweep_shuffles_node_rows_instead_of_arcs(ring):
    search, shuffle_counts = ring
    assert group_by_label(
        collect_sorted_rows(search.members, "node", "community")
    ) == set(map(frozenset, CLIQUES))
    assert max(shuffle_counts) < 2 * len(EDGES)


def test_node_stays_settled_when_low_weight_neighbour_moves():
    columns = ["src", "dst", "weight", "src_community", "dst_community"]
    node_arcs = pd.DataFrame(
        [(1, 2, 9, 1, 1), (1, 3, 1, 1, 1), (1, 4, 2, 1, 4)], columns=columns
    )
    block = blocks.Block(
        node_arcs.assign(strength=12, src_total=30, dst_total=30), scale=0.0
    )
    assert block.move_nodes() == ([False], [pytest.approx(8)])
    neighbour_arcs = pd.DataFrame(
        [(3, 1, 1, 1, 1), (3, 4, 5, 1, 4), (3, 6, 3, 1, 6)], columns=columns
    )
    losses = blocks.compute_slack_losses(neighbour_arcs, pd.Series({3: 4}))
    assert losses.to_numpy().tolist() == [[1, 2, 2], [4, 0, 10], [6, 3, 6]]


def test_block_assignment_does_not_shuffle_neighbours(ring):
    _, shuffle_counts = ring
    assert shuffle_counts[0] == sum(map(len, CLIQUES))


def test_greedy_grouping_follows_heavy_edges_and_stops_at_capacity(spark):
    level = make_level(spark, EDGES)
    groups = group_by_label(collect_sorted_rows(level.gather(full=1000)))
    assert len(groups) <= 3 * len(CLIQUES)
    assert all(any(group <= set(clique) for clique in CLIQUES) for group in groups)
    assert all(
        node == group for node, group in collect_sorted_rows(level.gather(full=1))
    )


def test_greedy_grouping_coarsens_chain_with_increasing_weights(spark):
    chain = [(f"{n:03}", f"{n + 1:03}", n + 1) for n in range(299)]
    group_by_node = dict(
        collect_sorted_rows(make_level(spark, chain).gather(full=1000))
    )
    assert len(group_by_node) == 300 and len(set(group_by_node.values())) < 225


def test_refining_whole_communities_skips_neighbour_lookup(ring, deals):
    search, _ = ring
    subcommunities = group_by_label(
        collect_sorted_rows(search.level.refine(search.members), "node", "label")
    )
    assert deals == [sum(map(len, CLIQUES))]
    assert all(
        len(nodes) > 1 and any(nodes <= set(clique) for clique in CLIQUES)
        for nodes in subcommunities
    )


def test_blocks_without_cross_block_edges_need_one_sweep(spark, deals):
    edges_df = make_df(
        spark,
        "src string, dst string, weight long",
        [edge for edge in EDGES if edge not in BRIDGES],
    )
    search = CommunitySearch.start(edges_df, arcs_per_block=200)
    assert group_by_label(
        collect_sorted_rows(search.members, "node", "community")
    ) == set(map(frozenset, CLIQUES))
    assert len(deals) == 1


def test_heavy_cross_block_edge_gives_node_negative_margin():
    rows = [(1, 2, 5, 7), (1, 8, 2, 7), (2, 1, 5, 12), (2, 8, 3, 12), (2, 9, 4, 12)]
    arcs = pd.DataFrame(rows, columns=["src", "dst", "weight", "strength"])
    margins = blocks.compute_margin_over_masked(
        arcs, pd.Series({2: 1, 1: 1}), scale=0.01
    )
    assert margins.to_dict() == pytest.approx({1: 5 - 2 - 0.84, 2: 5 - 7 - 0.84})


def test_only_affected_communities_are_reaggregated(spark, ring):
    search, _ = ring
    community_by_node = dict(collect_sorted_rows(search.members, "node", "community"))
    swept_df = make_df(
        spark,
        "community string, home string",
        [(community_by_node["0-0"], None), (None, community_by_node["1-0"])],
    )
    affected_df, unaffected_df = search.level._set_aside(search.members, swept_df, 2)
    assert (
        sorted(node for node, in collect_sorted_rows(affected_df, "node"))
        == CLIQUES[0] + CLIQUES[1]
    )
    assert unaffected_df.count() == sum(map(len, CLIQUES[2:]))


def test_contraction_relabels_each_edge_once_and_preserves_weights(
    spark, monkeypatch, no_broadcast
):
    relabel_counts = []
    original_relabel = levels.relabel

    def count_and_relabel(edges, *args, **kwargs):
        relabel_counts.append(edges.count())
        return original_relabel(edges, *args, **kwargs)

    monkeypatch.setattr(levels, "relabel", count_and_relabel)
    level = make_level(
        spark,
        [("a", "b", 3), ("b", "c", 1), ("d", "a", 4), ("c", "d", 7), ("d", "e", 9)],
    )
    level = level.contract(
        make_df(spark, "node string, label string", list(zip("abcde", "zzyye")))
    )
    expected = [
        ("e", "y", 9),
        ("y", "e", 9),
        ("y", "y", 14),
        ("y", "z", 5),
        ("z", "y", 5),
        ("z", "z", 6),
    ]
    assert sorted(collect_sorted_rows(level.arcs)) == expected
    level = level.contract(
        make_df(spark, "node string, label string", list(zip("zye", "zze")))
    )
    assert sorted(collect_sorted_rows(level.arcs)) == [
        ("e", "z", 9),
        ("z", "e", 9),
        ("z", "z", 30),
    ]
    assert relabel_counts == [5, 4]


def test_join_on_node_does_not_shuffle_links(ring, no_broadcast, capsys):
    search, _ = ring
    search.level._links.join(search.members, "node").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
