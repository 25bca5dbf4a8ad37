"""Tests that stored tables stay consistent after invalid data and interrupted writes."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from fairstop.schemas import STOPS, TableSpec
from fairstop.session import run_concurrently
from fairstop.sources import files
from fairstop.sources.files import exists
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    scratch_path,
    scratch_scope,
)
from fairstop.sources.tables import MissingValueError, StoredTable
from tests.building import Crash, make_df
from tests.comparing import assert_rows_equal

DAILY_SPEC = TableSpec("daily", {"id": "int"}, required=("id",), partition="day")
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable.under(spark, str(tmp_path), DAILY_SPEC)
    stored_table.replace(make_df(spark, DAILY_SPEC.ddl, [(1, MONDAY), (2, TUESDAY)]))
    return stored_table


def test_conform_reorders_casts_and_fills_columns(spark):
    raw_df = make_df(
        spark, "latitude string, stop_id int, extra string", [("n/a", 7, "x")]
    )
    conformed_df = STOPS.conform(raw_df)
    assert conformed_df.dtypes == list(STOPS.columns.items())
    assert_rows_equal(conformed_df, [("7", None, None, None, None, None)])
    assert STOPS.differences(conformed_df) == []
    assert {
        "column stop_id is int, expected string",
        "column extra is not declared",
    } < set(STOPS.differences(raw_df))


def test_replace_from_same_table_writes_once_and_keeps_table_readable(
    spark, table, tmp_path, monkeypatch
):
    counts_after_write = []
    original_write = DataFrameWriter.parquet

    def write_and_record_count(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        counts_after_write.append(table.read().count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_count)
    assert_rows_equal(table.replace(table.read().filter("id = 2")), [(2, TUESDAY)])
    assert counts_after_write == [2] and sorted(
        path.name for path in tmp_path.iterdir()
    ) == ["_replaced", "daily"]
    (previous_version_dir,) = (tmp_path / "_replaced" / "daily").iterdir()
    assert_rows_equal(
        spark.read.parquet(str(previous_version_dir)), [(1, MONDAY), (2, TUESDAY)]
    )


def test_nulls_in_required_column_leave_table_unchanged(spark, table):
    with pytest.raises(MissingValueError, match="id"):
        table.replace(make_df(spark, DAILY_SPEC.ddl, [(None, MONDAY)]))
    table.recover()
    assert_rows_equal(table.read(), [(1, MONDAY), (2, TUESDAY)])


def test_replace_refuses_to_overwrite_non_table_path(spark, tmp_path):
    notes_file = tmp_path / "odd [name]" / "notes.txt"
    notes_file.parent.mkdir()
    notes_file.write_text("keep me")
    for target in (notes_file, notes_file.parent):
        with pytest.raises(FileExistsError):
            StoredTable(spark, str(target), DAILY_SPEC).replace(
                make_df(spark, DAILY_SPEC.ddl, [(1, MONDAY)])
            )
    assert notes_file.read_text() == "keep me"


def test_replace_partitions_preserves_other_partitions(spark, table):
    table.replace_partitions(make_df(spark, DAILY_SPEC.ddl, [(9, TUESDAY)]))
    assert_rows_equal(table.read(), [(1, MONDAY), (9, TUESDAY)])


@pytest.mark.parametrize(
    ("method", "renames"),
    [
        ("replace", 0),
        ("replace", 1),
        *(("replace_partitions", completed) for completed in range(4)),
    ],
)
def test_interrupted_replace_is_readable_and_completed_by_next_writer(
    spark, table, monkeypatch, method, renames
):
    remaining_renames = [files.rename] * renames

    def rename_or_crash(*args):
        if not remaining_renames:
            raise Crash
        remaining_renames.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(files, "rename", rename_or_crash)
        getattr(table, method)(table.read().selectExpr("id + 10 AS id", "day"))
    assert_rows_equal(table.read_existing(), [(11, MONDAY), (12, TUESDAY)])
    table.append(make_df(spark, DAILY_SPEC.ddl, [(3, MONDAY)]))
    table.recover()
    assert_rows_equal(table.read(), [(3, MONDAY), (11, MONDAY), (12, TUESDAY)])


def test_append_missing_is_idempotent_and_preserves_duplicate_counts(spark, table):
    incoming_df = make_df(
        spark, DAILY_SPEC.ddl, [(1, MONDAY), (1, MONDAY), (5, TUESDAY)]
    )
    assert [
        table.append_missing(incoming_df)[1],
        table.append_missing(incoming_df)[1],
    ] == [2, 0]
    assert_rows_equal(
        table.read(), [(1, MONDAY), (1, MONDAY), (2, TUESDAY), (5, TUESDAY)]
    )


def test_append_missing_with_empty_input_does_not_create_table(spark, tmp_path):
    table = StoredTable.under(spark, str(tmp_path), DAILY_SPEC)
    assert table.append_missing(make_df(spark, DAILY_SPEC.ddl, []))[1] == 0
    assert not table.exists() and table.read().isEmpty()


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "any").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert all(exists(spark, path) for path in unscoped_files) and not any(
        exists(spark, path) for path in scoped_files
    )


def test_drop_materialized_deletes_only_scratch_tables(spark, table):
    scratch_df = materialize(spark.range(3))
    stored_df = table.read()
    scratch_files = scratch_df.inputFiles()
    drop_materialized(scratch_df, stored_df)
    assert (
        not any(exists(spark, path) for path in scratch_files)
        and stored_df.count() == 2
    )
