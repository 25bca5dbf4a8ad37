"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that feed the next iteration of an algorithm, are written as Parquet under
`spark.checkpoint.dir`. This truncates the lineage, survives executor loss, and gives the optimizer accurate
size statistics. All tables go into one per-application directory, which is deleted when the application
exits. Iterative algorithms call `drop_materialized` on each iteration's result once the next is written.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fairstop.sources.files import resolve_hadoop_path

_application_folders: dict[tuple[str, str | None], str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, cleaned up when the application or enclosing `scratch_scope` exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so that long-running jobs do not leak storage."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back. `compression` overrides the session's Parquet codec."""
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path, compression=compression)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def materialize_bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like `materialize`, but bucket by `key` so joins on it avoid a shuffle. Repartition `df` to match beforehand.

    Spark only supports bucketing for catalog tables, so the table is registered just long enough to be loaded.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    table_name = f"fairstop_step_{uuid.uuid4().hex}"
    # Qualify the path, since the catalog would resolve a relative one against the warehouse directory.
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    df.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=fs.makeQualified(hadoop_path).toString()
    )
    try:
        materialized = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    _materialized_paths[materialized] = path
    return materialized


def is_materialized(df: DataFrame) -> bool:
    """Return whether `df` was returned by `materialize`."""
    return df in _materialized_paths


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    with _application_folders_lock:
        key = (sc.applicationId, checkpoint_dir)
        if key not in _application_folders:
            # Only local-mode sessions reach this point without a checkpoint directory.
            parent = checkpoint_dir or f"file://{tempfile.gettempdir()}"
            folder = f"{parent.rstrip('/')}/fairstop-{uuid.uuid4().hex}"
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[key] = folder
        return _application_folders[key]
