"""Tests that join, ranking and sequence operators return exact results on skewed keys and values."""

import random
import statistics
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from fairstop.operators.joins import ROWS_PER_SALT, lookup_join, salted_join
from fairstop.operators.ranking import (
    compute_distribution,
    exact_median,
    gini_of_distribution,
    with_priority,
    with_tier,
)
from fairstop.operators.sequences import PartitionedSequences
from fairstop.operators.sizing import estimated_bytes, fits_broadcast, memory_bytes
from fairstop.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 200 + [None] * 50 + ["cold", "twice", "absent"]
    facts_df = make_df(spark, "id int, key string", enumerate(keys))
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("cold", 2), ("twice", 3), ("twice", 4), (None, 5)],
    )
    for fans_out in (False, True):
        salted_df = salted_join(
            facts_df, lookup_df, ["key"], how, fans_out=fans_out, rows_per_salt=1
        )
        assert_rows_equal(
            salted_df, collect_sorted_rows(facts_df.join(lookup_df, "key", how))
        )


def test_lookup_join_salts_hot_key_above_broadcast_threshold(
    spark, no_broadcast, capsys
):
    lookup_df = spark.range(10).toDF("key")
    assert not fits_broadcast(lookup_df)
    lookup_join(
        spark.range(2 * ROWS_PER_SALT).withColumn("key", F.lit(1)), lookup_df, "key"
    ).explain()
    assert "_salt" in next(
        line for line in capsys.readouterr().out.splitlines() if "SortMergeJoin" in line
    )


def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark):
    df = materialize(
        spark.range(2000).selectExpr(
            "id", "array(struct(repeat('x', 50000) AS text)) AS nested"
        )
    )
    assert estimated_bytes(df) < 1e6 and memory_bytes(df) == pytest.approx(
        1e8, rel=0.01
    )
    assert not fits_broadcast(df) and fits_broadcast(df.select("id"))


def test_rank_median_and_gini_match_brute_force(spark):
    rng = random.Random(0)
    values = (
        [0.0] * 90
        + [rng.uniform(-5, 5) for _ in range(80)]
        + [7 + n * 1e-9 for n in range(128)]
        + [1e-30, 1e30]
    )
    df = make_df(spark, "id int, value double", enumerate([*values, None]))
    non_null_df = df.filter("value IS NOT NULL")
    assert exact_median(df, "value") == statistics.median(values)
    assert exact_median(df.filter("id > 0"), "value") == statistics.median(values[1:])
    assert exact_median(df.filter("value IS NULL"), "value") is None
    expected_ranks = [
        (row_id, value, 1 + sum(other > value for other in values))
        for row_id, value in enumerate(values)
    ]
    assert_rows_equal(with_priority(non_null_df, "value"), expected_ranks)

    abs_values = [abs(value) for value in values[:-1]]
    expected_gini = sum(abs(a - b) for a in abs_values for b in abs_values) / (
        2 * len(abs_values) * sum(abs_values)
    )
    assert_rows_equal(
        compute_distribution(non_null_df.filter("value < 1e9"), F.abs("value")).agg(
            gini_of_distribution()
        ),
        [(expected_gini,)],
    )


@pytest.mark.parametrize(
    ("counts", "tiers"),
    [
        ([12, 8, 5], "High Medium Low"),
        ([4], "Low"),
        ([3, 3, 3], "Low Low Low"),
        ([0, 1, 2, 3], "Low Medium High High"),
        ([0, 0, 0, 0, 0, 1, 1], "Low Low Low Low Low High High"),
    ],
)
def test_tiers_are_percent_rank_tertiles(spark, counts, tiers):
    tiered_df = with_tier(
        make_df(spark, "id int, count int", enumerate(counts)), F.col("count")
    )
    assert [tier for _, _, tier in collect_sorted_rows(tiered_df)] == tiers.split()


def test_tier_filter_is_applied_after_ranking(spark):
    counts_df = make_df(spark, "count int", [(12,), (8,), (5,)])
    assert_rows_equal(
        with_tier(counts_df, F.col("count"), only="Medium"), [(8, "Medium")]
    )
    with pytest.raises(ValueError, match="tier"):
        with_tier(counts_df, F.col("count"), only="medium")


@pytest.mark.parametrize(
    ("stretch", "rows_per_key"), [(1, 50), (7, 50), (1000, 50), (7, 1000)]
)
def test_pairs_and_runs_are_independent_of_partitioning(spark, stretch, rows_per_key):
    rng = random.Random(stretch)
    rows = sorted(
        (rng.choice("aaaab"), time, rng.choice("xxxxxy"))
        for time in rng.sample(range(400), 150)
    )
    events_df = make_df(
        spark,
        "key string, time int, kind string",
        rng.sample(rows, len(rows)) + rows[:20],
    )
    sequences = PartitionedSequences.of(
        events_df,
        ["key"],
        ["time", "kind"],
        F.floor(F.col("time") / stretch),
        rows_per_key,
    )

    pairs_df = sequences.pairs().selectExpr(
        "key", "previous.time AS a", "current.time AS b"
    )
    assert_rows_equal(
        pairs_df, [(a[0], a[1], b[1]) for a, b in pairwise(rows) if a[0] == b[0]]
    )

    runs_df = sequences.runs(
        lambda previous, current: previous["kind"] == current["kind"]
    )
    expected = [
        (key, run_no, run[0][1], run[-1][1], len(run))
        for key, key_rows in groupby(rows, key=lambda row: row[0])
        for run_no, run in enumerate(
            (list(run) for _, run in groupby(key_rows, key=lambda row: row[2])), start=1
        )
    ]
    assert_rows_equal(
        runs_df.selectExpr(
            "key", "run_no", "first.time AS a", "last.time AS b", "size"
        ),
        expected,
    )


@pytest.mark.parametrize("rows_per_key", [5, 1000])
def test_sort_partition_count_scales_with_row_count(spark, monkeypatch, rows_per_key):
    monkeypatch.setattr("fairstop.operators.sequences.ROWS_PER_TASK", 100)
    events_df = spark.range(2000).selectExpr("id % 200 AS key", "id AS time")
    partitioned_df = PartitionedSequences.of(
        events_df, ["key"], ["time"], F.floor(F.col("time") / 500), rows_per_key
    ).rows
    by_partition = partitioned_df.withColumn("task", F.spark_partition_id()).groupBy(
        "task"
    )
    partition_sizes = [
        size for size, in collect_sorted_rows(by_partition.count(), "count")
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 250
