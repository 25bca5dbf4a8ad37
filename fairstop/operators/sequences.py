"""Ordered per-key window operations that avoid processing a hot key in a single task.

Rows are ordered by `fields`, whose leading columns must uniquely identify a row; duplicate rows are dropped.
If no key is hot, one window per key is used. Otherwise rows are partitioned by key and `bucket`, a coarse
non-decreasing function of the sort order such as the hour, and only each bucket's boundary rows are
combined per key. The partition count scales with the row count to keep memory per task bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstop.operators.sizing import shuffle_partitions

ROWS_PER_KEY = 250_000
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class PartitionedSequences:
    """The deduplicated `rows` of every key, partitioned by the `parts` columns for sorting within each partition."""

    rows: DataFrame
    keys: list[str]
    fields: list[str]
    parts: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        fields: Sequence[str],
        bucket: Column,
        rows_per_key: int = ROWS_PER_KEY,
    ) -> PartitionedSequences:
        """Choose a partitioning for `df` from its row counts per key. Counting reads only the key columns."""
        keys, fields, rows = list(keys), list(fields), df.select(*keys, *fields)
        max_key_rows, total_rows = (
            rows.groupBy(keys).count().agg(F.max("count"), F.sum("count")).first()
        )
        partition_columns = keys
        num_partitions = math.ceil((total_rows or 0) / ROWS_PER_TASK)
        if (max_key_rows or 0) > rows_per_key:
            # Deduplicate first, since all duplicates of a row would land in the same bucket.
            rows = rows.distinct().withColumn("_stretch", bucket)
            partition_columns = [*keys, "_stretch"]
        partitioned = (
            rows.repartition(num_partitions, *partition_columns)
            if num_partitions > shuffle_partitions(rows)
            else rows.repartition(*partition_columns)
        )
        return cls(
            partitioned.distinct() if partition_columns == keys else partitioned,
            keys,
            fields,
            partition_columns,
        )

    def pairs(self) -> DataFrame:
        """Return each pair of consecutive rows per key, as the structs `previous` and `current`."""
        partition_window = Window.partitionBy(self.parts).orderBy(self.fields)
        row = F.struct(self.fields)
        lagged = self.rows.withColumns(
            {"previous": F.lag(row).over(partition_window), "current": row}
        )
        columns = [*self.keys, "previous", "current"]
        if self.parts == self.keys:
            return lagged.select(columns).filter("previous IS NOT NULL")
        boundary_flags = {
            "_first": F.isnull("previous"),
            "_last": F.isnull(F.lead("_stretch").over(partition_window)),
        }
        boundary_rows = lagged.withColumns(boundary_flags).filter("_first OR _last")
        boundary_pairs = boundary_rows.withColumn(
            "previous",
            F.lag("current").over(Window.partitionBy(self.keys).orderBy("current")),
        )
        return (
            lagged.select(columns)
            .union(boundary_pairs.filter("_first").select(columns))
            .filter("previous IS NOT NULL")
        )

    def runs(self, is_same_run: Callable[[Column, Column], Column]) -> DataFrame:
        """Sessionize each key's rows into runs, returning the 1-based `run_no`, `first` and `last` row, and `size`.

        A row extends the current run if `is_same_run(previous, current)` is true.
        """

        def starts_run(previous: Column, current: Column) -> Column:
            return F.when(is_same_run(previous, current), 0).otherwise(1)

        partition_window = Window.partitionBy(self.parts).orderBy(self.fields)
        row = F.struct(self.fields)
        boundary_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
        partial_runs = (
            self.rows.withColumns(
                {
                    "_starts": starts_run(F.lag(row).over(partition_window), row),
                    "first": row,
                    "last": row,
                }
            )
            .withColumn(
                "run_no",
                F.sum("_starts").over(
                    partition_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*self.parts, "run_no")
            .agg(*boundary_aggs, F.count("*").alias("size"))
        )
        if self.parts == self.keys:
            return partial_runs
        key_window = Window.partitionBy(self.keys).orderBy("_stretch")
        offsets = (
            partial_runs.groupBy(self.parts)
            .agg(*boundary_aggs, F.count("*").alias("fragments"))
            .withColumn(
                "runs",
                F.col("fragments")
                - 1
                + starts_run(F.lag("last").over(key_window), F.col("first")),
            )
            .select(
                *self.parts,
                (F.sum("runs").over(key_window) - F.col("fragments")).alias("_offset"),
            )
        )
        grouped_runs = partial_runs.join(offsets, self.parts).groupBy(
            *self.keys, F.expr("_offset + run_no AS run_no")
        )
        return grouped_runs.agg(*boundary_aggs, F.sum("size").alias("size"))
