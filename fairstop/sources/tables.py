"""Plain Parquet tables that can be overwritten or appended to without losing or duplicating rows.

New data is written once to a staging directory next to the table and validated while the old data stays readable.
It is then committed by renaming either the whole directory or one partition at a time. If the commit is interrupted,
readers already see the new data, and the next writer completes the renames. Concurrent writers are not supported.

Replaced data is not deleted. It is archived in `_replaced/<table>/` next to the table, for the storage owner to
restore or expire. The file system should support atomic directory renames, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fairstop.schemas import TableSpec
from fairstop.sources import files
from fairstop.sources.scratch import materialize_with_metrics

# Commit markers for validated staging directories, one per overwrite mode.
_REPLACE_TABLE_MARKER = "_REPLACES_TABLE"
_REPLACE_PARTITIONS_MARKER = "_REPLACES_PARTITIONS"


class MissingValueError(ValueError):
    """Raised when new data has nulls in a required column. The stored table is left unchanged."""


class Appended(NamedTuple):
    """The number of rows an append wrote and the partitions it affected."""

    rows: int
    partitions: Collection = ()


class StoredTable:
    """A Parquet table defined by `spec` and stored at `path`.

    Rows are shuffled by the partition column before writing. Disabling `rebalance` skips that shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, rebalance: bool = True
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.rebalance = rebalance

    @classmethod
    def under(cls, spark: SparkSession, folder: str, spec: TableSpec) -> StoredTable:
        """Return the table stored at `<folder>/<spec.name>`."""
        return cls(spark, f"{folder.rstrip('/')}/{spec.name}", spec)

    def exists(self) -> bool:
        return files.exists(self.spark, self._folders()[0])

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given `partitions` without listing any others.

        Returns an empty DataFrame if the table has never been written.
        """
        folders = [
            folder for folder in self._folders() if files.exists(self.spark, folder)
        ]
        if partitions is None and len(folders) <= 1:
            scans = [self._scan(folder, [folder]) for folder in folders]
        else:
            remaining = {
                self._name(value)
                for value in (self.partitions() if partitions is None else partitions)
            }
            scans = []
            for folder in folders:
                found = {
                    name
                    for name in remaining
                    if files.exists(self.spark, f"{folder}/{name}")
                }
                remaining -= found
                scans += (
                    [self._scan(folder, [f"{folder}/{name}" for name in sorted(found)])]
                    if found
                    else []
                )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self.spec.conform(self.spark.range(0))
        )

    def read_existing(self) -> DataFrame:
        """Like `read`, but raise if the table is missing, so that a wrong path is not mistaken for an empty table."""
        if not self.exists():
            raise FileNotFoundError(
                f"There is no {self.spec.name} table at {self.path}."
            )
        return self.read()

    def read_as_written(self) -> DataFrame:
        """Read the table with the schema inferred from its files, for validation. A missing table has no columns."""
        if not self.exists():
            return self.spark.range(0).select()
        if self.spec.partition and not self._names_in(self._folders()[-1]):
            return self.read()
        return self.spark.read.parquet(self._folders()[-1])

    def partitions(self) -> set[str]:
        """Return the stored partition values as strings."""
        return {
            name.partition("=")[2]
            for folder in self._folders()
            for name in self._names_in(folder)
        }

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written table. `df` may read from this table."""
        files.touch(self.spark, f"{self._stage(df)}/{_REPLACE_TABLE_MARKER}")
        self.recover()
        return self.read()

    def replace_partitions(self, df: DataFrame, also: Collection = ()) -> None:
        """Overwrite the partitions present in `df`, and those listed in `also` even if that leaves them empty.

        Other partitions are unchanged. `df` may read from this table.
        """
        staging_dir = self._stage(df)
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
        for value in also:
            fs.mkdirs(hadoop_path.suffix(f"/{self._name(value)}"))
        files.touch(self.spark, f"{staging_dir}/{_REPLACE_PARTITIONS_MARKER}")
        self.recover()
        fs.delete(hadoop_path, True)

    def rebuild_partitions(self, df: DataFrame) -> None:
        """Write `df` with dynamic partition overwrite, for summaries that a rerun can recompute from their source."""
        writer = self._arrange(df).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.spec.partition)

    def append(self, df: DataFrame) -> Appended:
        """Append `df` without deduplicating against existing rows."""
        self.recover()
        observation = Observation()
        partition_metrics = (
            [F.collect_set(self.spec.partition).alias("partitions")]
            if self.spec.partition
            else []
        )
        observed = self._arrange(df).observe(
            observation, F.count("*").alias("rows"), *partition_metrics
        )
        observed.write.parquet(
            self.path, mode="append", partitionBy=self.spec.partition
        )
        return Appended(**observation.get)

    def append_missing(
        self,
        df: DataFrame,
        predicate: Column | None = None,
        days: Collection[date] | None = None,
    ) -> tuple[DataFrame, int]:
        """Append the rows of `df` not yet stored, and return them with their count. Skip the write if there are none.

        Duplicates are matched one for one (`EXCEPT ALL`), so a rerun completes an interrupted append exactly. Only
        the partitions present in `df` are compared, and within them only the stored rows that match `predicate`.
        `df` should be cheap to read, since finding those partitions takes an extra pass unless `days` lists them.
        """
        self.recover()
        new_rows = self.spec.conform(df)
        if self.exists():
            if days is None and self.spec.partition:
                days = collect_distinct_dates(new_rows, self.spec.partition)
            existing = self.read(days)
            unmatched = new_rows.exceptAll(
                existing if predicate is None else existing.filter(predicate)
            )
            new_rows, metrics = materialize_with_metrics(unmatched, rows=F.count("*"))
            return new_rows, metrics["rows"] and self.append(new_rows).rows
        return new_rows, 0 if new_rows.isEmpty() else self.append(new_rows).rows

    def recover(self) -> None:
        """Commit any validated staged data. Jobs call this before reading a table they are about to modify."""
        parent, separator, name = self.path.rpartition("/")
        archive_dir = f"{parent}{separator}_replaced/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        for staging_dir in self._staged(_REPLACE_TABLE_MARKER):
            self._swap(staging_dir, self.path, archive_dir)
        for staging_dir in self._staged(_REPLACE_PARTITIONS_MARKER):
            for partition in self._names_in(staging_dir):
                self._swap(
                    f"{staging_dir}/{partition}",
                    f"{self.path}/{partition}",
                    f"{archive_dir}/{partition}",
                )

    def _swap(self, staged_path: str, target_path: str, archive_path: str) -> None:
        if files.exists(self.spark, target_path):
            files.rename(self.spark, target_path, archive_path)
        files.rename(self.spark, staged_path, target_path)

    def _staged(self, marker: str) -> list[str]:
        folders = files.list_paths_with_prefix(self.spark, f"{self.path}.staged-")
        return [
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{marker}")
        ]

    def _folders(self) -> list[str]:
        """Return the directories with the current data. For each partition, the first that has it takes precedence."""
        return self._staged(_REPLACE_TABLE_MARKER) or [
            *self._staged(_REPLACE_PARTITIONS_MARKER),
            self.path,
        ]

    def _name(self, value) -> str:
        return f"{self.spec.partition}={value}"

    def _names_in(self, folder: str) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in files.list_paths_with_prefix(
                self.spark, f"{folder}/{self._name('')}"
            )
        ]

    def _stage(self, df: DataFrame) -> str:
        """Write `df` to a new staging directory and return its path. Raise if a required column has nulls."""
        files.check_replaceable(self.spark, self.path, self.spec.partition)
        self.recover()
        staging_dir = f"{self.path}.staged-{uuid.uuid4().hex}"
        observation = Observation()
        null_counts = [
            F.count_if(F.isnull(name)).alias(name) for name in self.spec.required
        ]
        df = self._arrange(df)
        try:
            (
                df.observe(observation, *null_counts) if null_counts else df
            ).write.parquet(staging_dir, partitionBy=self.spec.partition)
            if violations := null_counts and {
                name: count for name, count in observation.get.items() if count
            }:
                raise MissingValueError(
                    f"{self.spec.name} has nulls in required columns: {violations}"
                )
        except Exception:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
            fs.delete(hadoop_path, True)
            raise
        return staging_dir

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema and rebalance it so that small partitions get one file and large ones many."""
        df = self.spec.conform(df)
        return (
            df.hint("rebalance", self.spec.partition)
            if self.spec.partition and self.rebalance
            else df
        )

    def _scan(self, folder: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.spec.ddl)
        if paths != [folder]:
            reader = reader.option("basePath", folder)
        return reader.parquet(*paths).select(*self.spec.stored_columns)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates in `column` for partition pruning. Dates are low-cardinality, so this stays small."""
    return df.agg(F.collect_set(column)).first()[0]
