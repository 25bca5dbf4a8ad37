"""Compare Spark results with DuckDB results and with expected rows."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}', hive_partitioning = 0)"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = collect_sorted_rows(df), _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:10]}"
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _values_match(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got, expected: {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as `sql` run in DuckDB over the inputs in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        assert_rows_equal(df, result.fetchall())


def group_by_label(pairs) -> set[frozenset]:
    """Group (item, label) pairs into sets of items, so clusterings can be compared regardless of label values."""
    groups = {}
    for item, label in pairs:
        groups.setdefault(label, set()).add(item)
    return {frozenset(group) for group in groups.values()}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple):
        non_floats = [
            (v is None, str(v) if isinstance(v, dict | list) else v)
            for v in row
            if not isinstance(v, float)
        ]
        return [(is_null, type(v).__name__, v) for is_null, v in non_floats], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
