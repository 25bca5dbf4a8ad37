"""SparkSession setup and helpers shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Iterative jobs build many similar query plans, so disable call-site capture and enlarge the codegen cache.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_PREFERRED_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "fairstop",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. SQL settings from the cluster or `config` override the project defaults."""
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(config or {})).getOrCreate()
    _set_conf_defaults(spark, _PREFERRED_SQL_SETTINGS)
    allow_duplicate_json_keys(spark)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value for duplicate JSON keys, as most parsers do, unless the session already sets this option."""
    _set_conf_defaults(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently, so that stragglers in one job do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]


def _set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
