"""Tests that jobs avoid redundant work and still handle edge cases. All inputs, even invalid ones, are synthetic."""

import re

import pytest

from fairstop import schemas
from fairstop.analysis import timetable
from fairstop.jobs import monitoring, positions, refresh
from fairstop.operators.joins import ROWS_PER_SALT, salted_join
from fairstop.settings import DEFAULTS
from fairstop.sources.tables import StoredTable
from fairstop.study import Study
from tests.building import (
    Crash,
    timestamp_at,
    make_response_body,
    make_df,
    make_vehicle_activity,
    make_position_row,
    make_response_row,
    write_parquet,
    write_inputs,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows


def read_table(spark, folder, spec):
    return StoredTable.under(spark, str(folder), spec).read()


def test_restarted_refresh_reuses_persisted_stop_routes(spark, tmp_path, written_plans):
    data_dir = write_inputs(
        tmp_path / "inputs",
        gtfs_routes=[("Q1", 0), ("Q1", 0), (None, 0)],
        gtfs_trips=[("t", 0, "Q1"), (None, 0, "Q1")],
        gtfs_stop_times=[("t", 0, "1"), ("t", 0, "1"), ("t", 0, None), (None, 0, "2")],
        gtfs_stops=[
            ("1", 0, 1, None, "40.5", "-73.5"),
            ("2", 0, 2, None, "40.6", "-73.5"),
        ],
    )

    def crash_after_positions(table_name):
        if table_name == "vehicle_positions":
            raise Crash

    with pytest.raises(Crash):
        refresh.refresh_tables(
            Study(spark, data_dir), str(tmp_path), "nightly", crash_after_positions
        )
    assert any("trip_id" in plan for plan in written_plans)
    written_plans.clear()
    refresh.refresh_tables(Study(spark, data_dir), str(tmp_path), "nightly")
    assert collect_sorted_rows(
        read_table(spark, tmp_path, schemas.PROXIMITY_SCORES), "stop_id"
    ) == [("1",)]
    assert not any("trip_id" in plan for plan in written_plans)


def test_replaying_responses_does_not_read_position_history(
    spark, tmp_path, monkeypatch
):
    response_rows = [
        *[make_response_row(1, make_response_body([make_vehicle_activity(), {}]))] * 2,
        make_response_row(2, None, 1440),
        make_response_row(3, None, status=None),
    ]
    responses_df = make_df(spark, "vehicle_responses", response_rows)
    routes_df = make_df(spark, "stored_routes", [("A", None, True)])
    first_report = positions.collect(responses_df, routes_df, str(tmp_path))
    specs_read, original_read = [], StoredTable.read
    with monkeypatch.context() as patch:
        patch.setattr(
            StoredTable,
            "read",
            lambda table, *days: specs_read.append(table.spec)
            or original_read(table, *days),
        )
        replay_report = positions.collect(responses_df, routes_df, str(tmp_path))
    assert (first_report, replay_report) == (
        positions.CollectionReport(2, 2, 1, 1),
        positions.CollectionReport(0, 2, 1, 1),
    )
    assert (
        replay_report.rows.dtypes == first_report.rows.dtypes
        and replay_report.rows.isEmpty()
    )
    assert read_table(spark, tmp_path, schemas.VEHICLE_POSITIONS).count() == 2
    assert_rows_equal(
        read_table(spark, tmp_path, schemas.REJECTED_ACTIVITIES).select("response_id"),
        [(1,), (1,)],
    )
    assert_rows_equal(
        read_table(spark, tmp_path, schemas.FAILED_POLLS).select("response_id"),
        [(2,), (3,)],
    )
    assert schemas.VEHICLE_POSITIONS not in specs_read


def test_import_skips_processed_files_using_only_metadata(
    spark, tmp_path, written_plans
):
    source_dir = tmp_path / "old history"
    tables_dir = tmp_path / "store"
    write_parquet(source_dir / "empty.parquet", "vehicle_positions", [])
    assert (
        positions.import_history(spark, str(source_dir), str(tables_dir)) == 0
        and not tables_dir.exists()
    )
    write_parquet(
        source_dir / "day 1.parquet",
        "vehicle_positions",
        [make_position_row(1, 0, bus=None)] * 2,
    )
    (source_dir / "_SUCCESS").write_text("done")
    assert positions.import_history(spark, str(source_dir), str(tables_dir)) == 2
    file_metadata_df = spark.read.parquet(str(source_dir)).select(
        *(f"_metadata.{name}" for name in schemas.IMPORTED_FILES.columns)
    )
    assert file_metadata_df.subtract(
        read_table(spark, tables_dir, schemas.IMPORTED_FILES)
    ).isEmpty()
    written_plans.clear()
    assert positions.import_history(spark, str(source_dir), str(tables_dir)) == 0
    (listing_plan,) = written_plans
    assert "Scan binaryFile" in listing_plan and "content" not in listing_plan


def test_hot_key_detection_only_counts_stop_times_per_trip(
    spark, no_broadcast, written_plans
):
    routes_df = make_df(spark, "gtfs_routes", [("Q1", 0), ("Q2", 1)])
    trips_df = make_df(
        spark,
        "gtfs_trips",
        [("t", 0, "Q1"), ("t", 0, "Q1"), ("t", 1, "Q2"), (None, 0, "Q1")],
    )
    stop_times = [
        ("t", 0, "1"),
        ("t", 0, "1"),
        ("t", 0, ""),
        ("t", 0, None),
        (None, 0, "2"),
        ("unknown", 0, "3"),
    ]
    stop_routes_df = timetable.stop_routes(
        routes_df,
        trips_df,
        make_df(spark, "gtfs_stop_times", stop_times),
        DEFAULTS.routes,
    )
    assert_rows_equal(stop_routes_df, [("1", "MTABC_Q1"), ("1", "MTABC_Q2")])
    hot_key_plans = "".join(plan for plan in written_plans if "_salts" in plan)
    assert "hashpartitioning(trip_id" in hot_key_plans and not re.search(
        r"hashpartitioning\(.*stop_id", hot_key_plans
    )
    assert "Join" not in hot_key_plans


def test_hot_trip_stop_times_are_deduplicated_and_salted(spark, no_broadcast):
    stop_times_df = spark.range(2 * ROWS_PER_SALT).selectExpr(
        "if(id > 0, 'hot', NULL) AS trip_id", "id % 2 AS stop_id"
    )
    joined_df = timetable.join_to_trips(
        stop_times_df,
        make_df(spark, "trip_id string, route_id string", [("hot", "A")]),
        ["trip_id"],
    )
    assert_rows_equal(joined_df, [("hot", 0, "A"), ("hot", 1, "A")])
    assert "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("key", "salted"), [("shared", True), (None, False)])
def test_hot_key_detection_uses_join_fan_out_and_ignores_null_keys(spark, key, salted):
    facts_df = make_df(spark, "id int, key string", enumerate([key] * 3))
    lookup_df = make_df(
        spark, "value int, key string", enumerate([key] * 3 + ["unused"] * 9)
    )
    joined_df = salted_join(
        facts_df, lookup_df, ["key"], "left", fans_out=True, rows_per_salt=8
    )
    assert_rows_equal(
        joined_df, collect_sorted_rows(facts_df.join(lookup_df, "key", "left"))
    )
    assert (
        "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == salted


def test_table_checks_scan_positions_once_and_reuse_parent_keys(
    spark, tmp_path, no_broadcast, written_plans
):
    history_rows = [
        make_position_row(1, 0),
        *[make_position_row(2, 0, route="gone", lat=91.0)] * 2,
        make_position_row(3, 0, route=None),
    ]
    table_contents = [
        (schemas.ROUTES, [("A",), ("A",), (None,)]),
        (schemas.STOPS, []),
        (schemas.STOP_ROUTES, [("1", "gone"), ("1", "A"), (None, "A")]),
        (schemas.VEHICLE_POSITIONS, history_rows),
    ]
    for spec, rows in table_contents:
        write_parquet(tmp_path / spec.name / "part-0.parquet", spec.ddl, rows)
    checks_df = monitoring.log_table_checks(
        spark, str(tmp_path), [spec for spec, _ in table_contents], timestamp_at(0)
    )
    assert_rows_equal(
        checks_df.filter("result = 'fail'").select(
            "table_name", "rule_name", "violations"
        ),
        [
            ("routes", "required", 1),
            ("stop_routes", "required", 1),
            ("stop_routes", "reference", 2),
            ("vehicle_positions", "range", 2),
            ("vehicle_positions", "reference", 2),
        ],
    )
    assert sum("true AS route_id_known" in plan for plan in written_plans) == 1
    assert all("stop_id" in plan for plan in written_plans if "_salts" in plan)
