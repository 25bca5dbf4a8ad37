"""Tests for shortest paths across tiles, using a synthetic street graph."""

import math

from pyspark.sql import GroupedData

from fairstop.operators.graph.paths import shortest_paths
from fairstop.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import assert_rows_equal


def test_converged_searches_keep_labels_without_reshuffling(spark, monkeypatch):
    shuffle_counts = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda left, right: shuffle_counts.append(left._df.count())
        or original_cogroup(left, right),
    )
    arcs = [
        (a, b, 1.0, a // 2, b // 2)
        for node in range(3)
        for a, b in ((node, node + 1), (node + 1, node))
    ]
    seeds = [
        (0, 0, "far", 0.0, math.inf),
        *((1, 3, f"near{n}", 0.0, 0.5) for n in range(100)),
    ]
    paths_df = shortest_paths(
        materialize(
            make_df(
                spark,
                "src long, dst long, length double, tile long, dst_tile long",
                arcs,
            )
        ),
        make_df(
            spark,
            "tile long, node long, source string, length double, longest double",
            seeds,
        ),
    )
    assert_rows_equal(
        paths_df,
        [(node, "far", float(node)) for node in range(4)]
        + [(3, f"near{n}", 0.0) for n in range(100)],
    )
    assert max(shuffle_counts[1:]) < 20
