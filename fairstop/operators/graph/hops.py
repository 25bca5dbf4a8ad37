"""Breadth-first search through shared groups, such as stops that share a route."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import materialize, scratch_path


def hops_to_targets(
    memberships: DataFrame, node_col: str, group_col: str, targets: DataFrame
) -> DataFrame:
    """Return the minimum number of `hops` from each node to any of `targets`, omitting nodes that reach none.

    Nodes that share a group are one hop apart. The search alternates between groups and nodes, which avoids a
    pairwise self-join of group members, and runs until the frontier is empty.
    """
    spark = memberships.sparkSession
    memberships = materialize(memberships.select(node_col, group_col))
    transfer_nodes = memberships.groupBy(node_col).count().filter("count > 1")
    transfers = materialize(
        lookup_join(memberships, transfer_nodes, node_col, "left_semi")
    )
    layers_path = scratch_path(spark, "hops")
    reached = (
        lookup_join(memberships, targets.select(node_col), node_col, "left_semi")
        .select(group_col)
        .distinct()
    )
    reader = spark.read.schema(reached.schema)
    previous = reached.limit(0)
    for hops in count(1):
        observation = Observation()
        reached.observe(observation, F.count("*").alias("groups")).write.parquet(
            f"{layers_path}/hops={hops}"
        )
        if not observation.get["groups"]:
            break
        frontier = reader.parquet(f"{layers_path}/hops={hops}")
        nodes = (
            lookup_join(transfers, frontier, group_col, "left_semi")
            .select(node_col)
            .distinct()
        )
        adjacent_groups = (
            lookup_join(transfers, nodes, node_col, "left_semi")
            .select(group_col)
            .distinct()
        )
        # A neighbour of the frontier is at most one hop closer, so only the last two layers need to be excluded.
        reached = adjacent_groups.join(frontier.union(previous), group_col, "left_anti")
        previous = frontier
    node_hops = lookup_join(
        memberships, reader.parquet(layers_path), group_col, "inner"
    ).select(node_col, "hops")
    return (
        node_hops.union(targets.select(node_col, F.lit(0)))
        .groupBy(node_col)
        .agg(F.min("hops").alias("hops"))
    )
