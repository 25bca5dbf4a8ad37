"""Listing, rename and marker-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at `path` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_paths_with_prefix(spark: SparkSession, prefix: str) -> list[str]:
    """Return the sorted paths that start with `prefix`, without recursing into subdirectories."""
    return sorted(status.getPath().toString() for status in _glob(spark, prefix, "*"))


def check_replaceable(
    spark: SparkSession, path: str, partition: str | None = None
) -> None:
    """Raise if `path` contains anything but Spark output, so a mistyped path cannot overwrite unrelated data."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    output_prefixes = ",".join(
        ["_", ".", "part-", *([f"{partition}="] if partition else [])]
    )
    unexpected_count = len(_glob(spark, path, "/*")) - len(
        _glob(spark, path, f"/{{{output_prefixes}}}*")
    )
    if unexpected_count or fs.isFile(hadoop_path):
        raise FileExistsError(
            f"{path} holds something other than an earlier output, and is not replaced."
        )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move `source` to `target`, which must not exist yet."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"{source} could not be renamed to {target}.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path` so that Spark treats it literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def _glob(spark: SparkSession, literal: str, pattern: str):
    fs, glob_path = resolve_hadoop_path(spark, escape_glob(literal) + pattern)
    return fs.globStatus(glob_path) or ()
