"""Tests for position ingestion and history maintenance jobs. All responses, including malformed ones, are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from fairstop.analysis.positions import response_outcomes, with_lineage
from fairstop.jobs import positions as jobs
from fairstop.jobs import refresh
from fairstop.jobs.monitoring import log_health_checks
from fairstop.plans import equity, ingestion
from fairstop.plans.sql import load_query
from fairstop.schemas import (
    FAILED_POLLS,
    MONITORING_LOG,
    REJECTED_ACTIVITIES,
    VEHICLE_POSITIONS,
)
from fairstop.settings import Settings
from fairstop.sources.siri import parse_activities
from fairstop.sources.tables import StoredTable
from fairstop.study import Study
from tests.building import (
    Crash,
    make_response_body,
    naive_timestamp_at,
    make_df,
    make_vehicle_activity,
    make_position_row,
    make_response_row,
    write_parquet,
    write_inputs,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows


@pytest.fixture
def routes(spark):
    return make_df(
        spark,
        "stored_routes",
        [("A", None, True), ("A", None, True), ("A", None, False), ("B", None, None)],
    )


def read_table(spark, folder, spec=VEHICLE_POSITIONS):
    return StoredTable.under(spark, str(folder), spec).read()


def run_history_import(spark, folder, rows, file_name="first.parquet"):
    write_parquet(folder / "elsewhere" / file_name, "vehicle_positions", rows)
    return jobs.import_history(spark, str(folder / "elsewhere"), str(folder))


def test_response_outcomes_classifies_edge_cases(spark):
    valid_body = make_response_body([make_vehicle_activity()])
    cases = [
        (None, valid_body, "failed", 0),
        (400, valid_body, "failed", 0),
        (399, valid_body, "ok", 1),
        (200, f"\n {valid_body}\n", "ok", 1),
        (200, '{"Siri": 1, ' + valid_body[1:], "ok", 1),
        (200, make_response_body([None, 5], [make_vehicle_activity()] * 3), "ok", 2),
        *(
            (200, body, "malformed", 0)
            for body in (
                None,
                " ",
                valid_body[:-1],
                valid_body + "}",
                valid_body + valid_body,
                f"{valid_body},{valid_body}",
            )
        ),
        *(
            (200, body, "malformed", 0)
            for body in ("<html>", "{'a': 1}", '{"a": NaN}', "{}]")
        ),
        *(
            (200, body, "empty", 0)
            for body in (
                "{}",
                "null",
                "[]",
                "7",
                make_response_body(),
                make_response_body([]),
                make_response_body(None),
                valid_body.lower(),
            )
        ),
        *(
            (200, body, "empty", 0)
            for body in (
                make_response_body(make_vehicle_activity()),
                make_response_body([], [make_vehicle_activity()]),
                f"[{valid_body}]",
                make_response_body("[1]"),
            )
        ),
    ]
    rows = [
        make_response_row(response_id, body, status=status)
        for response_id, (status, body, *_) in enumerate(cases)
    ]
    outcomes_df = response_outcomes(make_df(spark, "vehicle_responses", rows))
    expected = [(response_id, *case[2:]) for response_id, case in enumerate(cases)]
    assert_rows_equal(
        outcomes_df.select("response_id", "outcome", "activity_count"), expected
    )


def test_parsing_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    response_outcomes(make_df(session, "vehicle_responses", []))
    assert session.conf.getAll == original_conf


def test_parse_activities_handles_missing_and_mistyped_fields(spark):
    activities = [
        make_vehicle_activity(
            DirectionRef=1,
            Bearing="12.5",
            VehicleLocation={"Latitude": "95.25", "Longitude": -73},
        ),
        make_vehicle_activity(
            bus=None, VehicleLocation={}, MonitoredCall=None, Bearing="n/a"
        ),
        make_vehicle_activity(
            bus=4417,
            VehicleLocation={"Latitude": True, "Longitude": "NaN"},
            Bearing=1e-7,
        ),
        None,
        {"MonitoredVehicleJourney": None},
        make_vehicle_activity(VehicleLocation=None),
        {"MonitoredVehicleJourney": {"VehicleLocation": {}}},
        {"MonitoredVehicleJourney": "text"},
    ]
    parsed_df = parse_activities(
        make_df(
            spark,
            "vehicle_responses",
            [make_response_row(1, make_response_body(activities))],
        )
    )
    assert_rows_equal(
        parsed_df.filter("reason IS NULL").select(
            "activity_index",
            "vehicle_id",
            "latitude",
            "longitude",
            "direction_ref",
            "next_stop_ref",
            "bearing",
        ),
        [
            (0, "bus1", 95.25, -73.0, "1", "MTA_1", 12.5),
            (1, None, None, None, None, None, None),
            (2, "4417", None, None, None, "MTA_1", 1e-7),
        ],
    )
    assert_rows_equal(
        parsed_df.filter("activity IS NOT NULL").select("activity_index", "reason"),
        [
            (3, "no_journey"),
            (4, "no_journey"),
            (5, "no_location"),
            (6, "no_vehicle"),
            (7, "no_location"),
        ],
    )


def test_collect_quarantines_invalid_input_and_is_idempotent(spark, routes, tmp_path):
    response_rows = [
        make_response_row(
            1,
            make_response_body(
                [make_vehicle_activity(), {}, make_vehicle_activity("bus2")]
            ),
        ),
        make_response_row(
            2, make_response_body([make_vehicle_activity()]), minutes=1440
        ),
        make_response_row(3, make_response_body([make_vehicle_activity()]), route="B"),
        make_response_row(4, "<html>", status=503),
        make_response_row(5, '{"Siri":'),
    ]
    responses_df = make_df(spark, "vehicle_responses", response_rows)
    assert jobs.collect(responses_df, routes, str(tmp_path)) == jobs.CollectionReport(
        3, 1, 1, 1
    )
    assert jobs.collect(responses_df, routes, str(tmp_path)).appended == 0
    assert collect_sorted_rows(
        with_lineage(read_table(spark, tmp_path)), "response_id", "activity_index"
    ) == [(1, 0), (1, 2), (2, 0)]
    assert collect_sorted_rows(
        read_table(spark, tmp_path, REJECTED_ACTIVITIES), "activity"
    ) == [("{}",)]
    assert collect_sorted_rows(
        read_table(spark, tmp_path, FAILED_POLLS), "response_id", "outcome"
    ) == [(4, "failed"), (5, "malformed")]
    partitions = {
        path.name for path in (tmp_path / "vehicle_positions").glob("collected_date=*")
    }
    assert partitions == {"collected_date=2026-03-04", "collected_date=2026-03-05"}


def test_collect_writes_nothing_for_empty_response(spark, routes, tmp_path):
    jobs.collect(
        make_df(
            spark, "vehicle_responses", [make_response_row(1, make_response_body([]))]
        ),
        routes,
        str(tmp_path),
    )
    assert not list(tmp_path.iterdir())


def test_backfill_inserts_each_missing_position_once(spark, routes, tmp_path):
    history_rows = [
        make_position_row("old", 1),
        make_position_row("old", 1),
        make_position_row("blank", 16, bus=None),
    ]
    run_history_import(spark, tmp_path, history_rows)
    response_rows = [
        make_response_row(
            1,
            make_response_body([make_vehicle_activity(), make_vehicle_activity(None)]),
            minutes=14,
        ),
        make_response_row(2, make_response_body([make_vehicle_activity()]), minutes=20),
        make_response_row(
            3,
            make_response_body([make_vehicle_activity(), make_vehicle_activity()]),
            minutes=17,
        ),
        make_response_row(4, make_response_body([make_vehicle_activity()]), minutes=-1),
    ]
    responses_df = make_df(spark, "vehicle_responses", response_rows)
    assert collect_sorted_rows(
        jobs.backfill(responses_df, routes, str(tmp_path)),
        "response_id",
        "activity_index",
    ) == [(3, 0), (4, 0)]
    assert jobs.backfill(responses_df, routes, str(tmp_path)).isEmpty()
    assert_rows_equal(
        read_table(spark, tmp_path).groupBy("collected_date").count(),
        [(date(2026, 3, 3), 1), (date(2026, 3, 4), 4)],
    )


def test_compaction_keeps_earliest_row_and_supports_date_filter(spark, tmp_path):
    history_rows = [
        *[
            make_position_row("b", 1),
            make_position_row("a", 1, stop=None),
            make_position_row("0", 2),
            make_position_row("route", 3, route="B"),
        ],
        *[
            make_position_row("x", 4, bus=None),
            make_position_row("x", 4, bus=None),
            make_position_row("y", 4, bus=None),
        ],
        *[make_position_row("next day", 1441)] * 2,
    ]
    run_history_import(spark, tmp_path, history_rows)
    expected_ids = [("a",), ("route",), ("x",), ("y",), ("next day",)]
    assert_rows_equal(
        jobs.compact(spark, str(tmp_path), [date(2026, 3, 4)]).select("position_id"),
        [*expected_ids, ("next day",)],
    )
    assert_rows_equal(
        jobs.compact(spark, str(tmp_path)).select("position_id"), expected_ids
    )


def test_incremental_collection_returns_only_appended_rows(spark, tmp_path):
    response_rows = [
        make_response_row(1, make_response_body([make_vehicle_activity()])),
        make_response_row(2, make_response_body([make_vehicle_activity()]), minutes=15),
    ]
    for response_count, expected in ((1, [(1,)]), (2, [(2,)]), (2, [])):
        data_dir = write_inputs(
            tmp_path / "in",
            vehicle_responses=response_rows[:response_count],
            stored_routes=[("A", None, True)],
        )
        assert (
            collect_sorted_rows(
                ingestion.collect_positions(spark, data_dir, str(tmp_path / "out")),
                "response_id",
            )
            == expected
        )


def test_replays_do_not_undo_compaction(spark, routes, tmp_path):
    responses_df = make_df(
        spark,
        "vehicle_responses",
        [
            make_response_row(
                n, make_response_body([make_vehicle_activity()]), minutes=15 + n
            )
            for n in (1, 2)
        ],
    )
    assert (
        run_history_import(
            spark,
            tmp_path,
            [
                make_position_row("a", 1),
                make_position_row("a", 1),
                make_position_row("rerun", 2),
            ],
        )
        == 3
    )
    assert jobs.collect(responses_df, routes, str(tmp_path)).appended == 2
    assert jobs.compact(spark, str(tmp_path)).count() == 2
    assert jobs.collect(responses_df, routes, str(tmp_path)).appended == 0
    assert jobs.import_history(spark, str(tmp_path / "elsewhere"), str(tmp_path)) == 0
    assert (
        run_history_import(
            spark,
            tmp_path,
            [make_position_row("late", 3, bus="bus2")],
            "second.parquet",
        )
        == 1
    )
    assert read_table(spark, tmp_path).count() == 3


def test_collect_retry_adds_no_duplicates_after_crash_before_recording_responses(
    spark, routes, tmp_path, monkeypatch
):
    responses_df = make_df(
        spark,
        "vehicle_responses",
        [make_response_row(1, make_response_body([make_vehicle_activity()] * 2))],
    )
    original_append = StoredTable.append

    def append_or_crash(table, df):
        if table.spec.name == "collected_responses":
            raise Crash
        return original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(StoredTable, "append", append_or_crash)
        jobs.collect(responses_df, routes, str(tmp_path))
    for rows_after_compaction in (1, 1):
        assert jobs.collect(responses_df, routes, str(tmp_path)).appended == 0
        assert jobs.compact(spark, str(tmp_path)).count() == rows_after_compaction


def test_daily_service_overwrites_only_affected_partitions(spark, tmp_path):
    history_df = make_df(
        spark,
        "vehicle_positions",
        [make_position_row(1, 0), make_position_row(2, 1440)],
    )
    new_positions_df = make_df(
        spark,
        "vehicle_positions",
        [make_position_row(3, 1441, route="B"), make_position_row(4, 1460, stop="1")],
    )
    jobs.update_daily_service(history_df, str(tmp_path))
    unaffected_files = sorted(
        (tmp_path / "daily_stop_service" / "service_date=2026-03-04").iterdir()
    )
    for _ in range(2):
        daily_service_df = jobs.update_daily_service(
            history_df.union(new_positions_df), str(tmp_path), new_positions_df
        )
        assert_rows_equal(
            daily_service_df,
            [("1", date(2026, 3, 4), 1, 1, 1), ("1", date(2026, 3, 5), 2, 2, 2)],
        )
    assert all(path.exists() for path in unaffected_files)


def test_health_checks_append_to_log_without_duplicates(spark, routes, tmp_path):
    rows = [make_position_row(slot, 15 * slot) for slot in range(96)] + [
        make_position_row("bad", 1440 + 45, bearing=361.0)
    ]
    history_df = make_df(spark, "vehicle_positions", rows)
    log_health_checks(history_df, routes, str(tmp_path), [date(2026, 3, 4)])
    assert (
        collect_sorted_rows(
            read_table(spark, tmp_path, MONITORING_LOG), "checked_at", "result"
        )
        == [(naive_timestamp_at(1440), "pass")] * 4
    )
    checks_df = log_health_checks(history_df, routes, str(tmp_path))
    assert_rows_equal(
        checks_df.filter("result = 'fail'").select("check_type", "route_id", "found"),
        [
            ("row_count", "A", 1),
            ("gap_detection", "A", 92),
            ("gap_detection", None, 92),
            ("schema_violation", None, 1),
        ],
    )
    assert_rows_equal(
        read_table(spark, tmp_path, MONITORING_LOG),
        collect_sorted_rows(checks_df.drop("found")),
    )


def test_refresh_recovers_from_crash_after_each_table(spark, tiny_data_dir, tmp_path):
    written_tables = []

    def crash_once_per_table(table_name):
        written_tables.append(table_name)
        if written_tables.count(table_name) == 1:
            raise Crash

    study = Study(spark, tiny_data_dir)
    for _ in refresh.WAVES:
        with pytest.raises(Crash):
            refresh.refresh_tables(
                study, str(tmp_path), "nightly", crash_once_per_table
            )
    refresh.refresh_tables(study, str(tmp_path), "nightly", crash_once_per_table)

    wave_by_table = {
        spec.name: wave_index
        for wave_index, wave in enumerate(refresh.WAVES)
        for spec in wave
    }
    assert sorted(written_tables) == sorted(
        2 * list(wave_by_table)
    ) and written_tables == sorted(written_tables, key=wave_by_table.get)
    for spec in refresh.TABLES:
        assert spark.read.parquet(str(tmp_path / spec.name)).dtypes == list(
            spec.stored_columns.items()
        )
    position_ids_sql = f"""SELECT position_id FROM vehicle_positions
              UNION ALL SELECT position_id FROM ({load_query("collected_positions")})"""
    assert_matches_sql(
        read_table(spark, tmp_path).select("position_id"),
        position_ids_sql,
        tiny_data_dir,
    )
    monitoring_log_sql = (
        f"SELECT * EXCLUDE (found) FROM ({load_query('daily_health_checks')})"
    )
    assert_matches_sql(
        read_table(spark, tmp_path, MONITORING_LOG), monitoring_log_sql, tiny_data_dir
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "stops")),
        load_query("stop_table"),
        tiny_data_dir,
    )
    scorecard_df = equity.neighborhood_scorecard(
        spark, tiny_data_dir, Settings(tables_dir=str(tmp_path))
    )
    assert any("proximity_scores" in path for path in scorecard_df.inputFiles())
    reference_input_dir = tmp_path / "inputs with the stored history"
    reference_input_dir.mkdir()
    for path in Path(tiny_data_dir).glob("*.parquet"):
        (reference_input_dir / path.name).symlink_to(
            tmp_path / path.stem if path.stem == "vehicle_positions" else path
        )
    assert_matches_sql(
        scorecard_df, load_query("neighborhood_scorecard"), str(reference_input_dir)
    )


@pytest.mark.parametrize(("minutes_apart", "shuffled"), [(1, False), (1440, True)])
def test_import_rebalances_only_to_avoid_small_files(
    spark, tmp_path, monkeypatch, minutes_apart, shuffled
):
    df_class, hints = type(spark.range(0)), []
    original_hint = df_class.hint
    monkeypatch.setattr(
        df_class,
        "hint",
        lambda df, name, *args: hints.append(name) or original_hint(df, name, *args),
    )
    monkeypatch.setattr(jobs, "MIN_ROWS_PER_FILE", 5)
    source_path = tmp_path / "history.parquet"
    write_parquet(
        source_path,
        "vehicle_positions",
        [make_position_row(n, n * minutes_apart) for n in range(4)] * 2,
    )
    assert jobs.import_history(spark, str(source_path), str(tmp_path / "store")) == 8
    assert_rows_equal(
        read_table(spark, tmp_path / "store").select("position_id"),
        [(str(n),) for n in range(4)] * 2,
    )
    assert ("rebalance" in hints) == shuffled


def test_collect_does_not_deduplicate_against_imported_positions(
    spark, tmp_path, monkeypatch, routes
):
    source_path = tmp_path / "history.parquet"
    tables_dir = str(tmp_path / "store")
    write_parquet(
        source_path,
        "vehicle_positions",
        [make_position_row(f"imported{n}", 0) for n in range(5)],
    )
    jobs.import_history(spark, str(source_path), tables_dir)
    compared_row_counts = []
    original_except_all = type(routes).exceptAll
    monkeypatch.setattr(
        type(routes),
        "exceptAll",
        lambda df, other: compared_row_counts.append(other.count())
        or original_except_all(df, other),
    )
    responses_df = make_df(
        spark,
        "vehicle_responses",
        [make_response_row(1, make_response_body([make_vehicle_activity()]))],
    )
    assert jobs.collect(responses_df, routes, tables_dir).appended == 1
    assert read_table(spark, tables_dir).count() == 6 and compared_row_counts == [0]
