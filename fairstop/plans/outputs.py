"""Helpers for resolving output directories and publishing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairstop.schemas import TableSpec
from fairstop.sources.scratch import scratch_path
from fairstop.sources.tables import StoredTable


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new scratch directory for a dry run."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, "tables")


def publish(df: DataFrame, spec: TableSpec, out_dir: str | None) -> DataFrame:
    """Overwrite the table defined by `spec` under `out_dir` with `df`, and return the written table."""
    spark = df.sparkSession
    return StoredTable.under(spark, resolve_output_dir(spark, out_dir), spec).replace(
        df
    )
