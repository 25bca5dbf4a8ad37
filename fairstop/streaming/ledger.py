"""Exact distinct counts over a stream with arbitrarily late data.

A watermark would drop late rows, and a state store without one would grow unbounded. Instead, facts are appended
to a *ledger*, a time-partitioned table, and each micro-batch re-aggregates only the partitions it affects.
Only distinct facts are counted, so replaying a batch is idempotent. Old partitions are neither read nor listed
unless a late row arrives for them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fairstop.schemas import TableSpec
from fairstop.sources.tables import StoredTable


@dataclass(frozen=True)
class Ledger:
    """The summary table `name` and its ledger, both partitioned by `period` (by default, the `hour` since the epoch).

    `summarize` aggregates facts into summary rows and must not aggregate across periods.
    """

    name: str
    facts: dict[str, str]
    summary: dict[str, str]
    summarize: Callable[[DataFrame], DataFrame]
    period: str = "hour"
    period_type: str = "bigint"

    def record(self, facts: DataFrame, out_dir: str) -> None:
        """Append `facts`, which must have the declared and period columns, and recompute the affected periods."""
        spark = facts.sparkSession
        ledger = self._table(spark, out_dir, f"{self.name}_ledger", self.facts)
        if affected_partitions := ledger.append(
            ledger.spec.conform(facts).distinct()
        ).partitions:
            summary = self._table(spark, out_dir, self.name, self.summary)
            summary.rebuild_partitions(self.summarize(ledger.read(affected_partitions)))

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """Read the current summary table, without the period column."""
        return (
            self._table(spark, out_dir, self.name, self.summary)
            .read()
            .drop(self.period)
        )

    def _table(
        self, spark: SparkSession, out_dir: str, name: str, columns: dict[str, str]
    ) -> StoredTable:
        spec = TableSpec(
            name, columns, partition=self.period, partition_type=self.period_type
        )
        return StoredTable.under(spark, out_dir, spec)
