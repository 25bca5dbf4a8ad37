"""Read GTFS schedule feeds, each stored as a directory of CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairstop.session import run_concurrently

# (required columns, optional columns) for each GTFS file.
FEED_COLUMNS = {
    "routes": (("route_id",), ("agency_id", "route_long_name")),
    "trips": (("trip_id", "route_id"), ("service_id", "direction_id")),
    "stop_times": (
        ("trip_id", "stop_id"),
        ("departure_time", "arrival_time", "stop_sequence"),
    ),
    "stops": (("stop_id",), ("stop_name", "stop_lat", "stop_lon")),
}


def read_feeds(
    spark: SparkSession,
    folders: Sequence[str],
    name: str,
    null_tokens: Sequence[str] = (),
    quoted_newlines: bool | None = None,
) -> DataFrame:
    """Union `<name>.txt` across all feeds, adding each feed's index in `folders` as `feed_rank`.

    Each feed is read using its own header. All values are strings: IDs keep leading zeros, 'NA' is an ordinary
    value, and only empty fields and `null_tokens` become null. Stops also get `line_no`, their row number
    within the feed.

    A file is split across tasks unless it has `quoted_newlines` (multiline fields), in which case a single task
    must read it. By default, every file is scanned once to detect this, regardless of its size.
    """
    if not folders:
        raise ValueError("At least one feed folder is needed.")
    readers = (
        partial(_read_feed, spark, folder, name, rank, quoted_newlines)
        for rank, folder in enumerate(folders)
    )
    combined = reduce(DataFrame.unionByName, run_concurrently(spark, *readers))
    return combined.replace(list(null_tokens), None) if null_tokens else combined


def _read_feed(
    spark: SparkSession, folder: str, name: str, rank: int, quoted_newlines: bool | None
) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.txt"
    if quoted_newlines is None:
        quoted_newlines = _has_unbalanced_quotes(spark, path)
    df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, multiLine=quoted_newlines
    )
    required, optional = FEED_COLUMNS[name]
    header = set(df.columns)
    if not header.issuperset(required):
        raise ValueError(f"{path} lacks the columns {sorted(set(required) - header)}")
    columns = [
        column if column in header else f"string(NULL) AS {column}"
        for column in required + optional
    ]
    if name == "stops":
        df = df if "line_no" in header else _number_lines(df)
        columns.append("try_cast(line_no AS bigint) AS line_no")
    return df.selectExpr(*columns, f"{rank} AS feed_rank")


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.text(path)
        .filter("""(length(value) - length(replace(value, '"'))) % 2 = 1""")
        .isEmpty()
    )


def _number_lines(df: DataFrame) -> DataFrame:
    """Add `line_no` in file order: the row number within a file split plus the row count of all preceding splits."""
    split_keys = ["_file", "_split_start"]
    with_splits = df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split_start",
        "monotonically_increasing_id() AS _order",
    )
    preceding_rows = F.sum("count").over(Window.orderBy(*split_keys)) - F.col("count")
    offsets = (
        with_splits.groupBy(*split_keys)
        .count()
        .select(*split_keys, preceding_rows.alias("_earlier"))
    )
    numbered = with_splits.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*split_keys).orderBy("_order"))
    )
    return numbered.join(offsets, split_keys).withColumn(
        "line_no", F.expr("_earlier + _place")
    )
