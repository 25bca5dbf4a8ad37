"""Tests for reports and checks that read the stored tables, using a small synthetic city."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from fairstop import schemas
from fairstop.jobs import monitoring, positions, refresh, reports
from fairstop.plans import access, network, service
from fairstop.settings import Settings
from fairstop.sources.tables import StoredTable
from fairstop.study import Study
from tests.building import (
    timestamp_at,
    make_response_body,
    make_bbox_ring,
    naive_timestamp_at,
    make_df,
    make_geojson,
    make_vehicle_activity,
    make_position_row,
    make_response_row,
    write_parquet,
    write_inputs,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

ROUTE_ID = "MTABC_Q1"


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    """Build a city with two stops 600 m apart, a school at one, a day of positions and a next-day response."""
    base_dir = tmp_path_factory.mktemp("city")
    boundary = make_geojson("Polygon", [make_bbox_ring(-73.51, 40.49, -73.49, 40.51)])
    data_dir = write_inputs(
        base_dir / "inputs",
        gtfs_routes=[("Q1", 0)],
        gtfs_trips=[("t", 0, "Q1")],
        gtfs_stop_times=[("t", 0, "1"), ("t", 0, "2")],
        gtfs_stops=[
            ("1", 0, 1, None, "40.5", "-73.5"),
            ("2", 0, 2, None, "40.5054", "-73.5"),
        ],
        stored_routes=[(ROUTE_ID, None, True)],
        vehicle_positions=[
            make_position_row(1, 0, ROUTE_ID),
            make_position_row(2, 1, ROUTE_ID),
            make_position_row(3, 15, ROUTE_ID, stop="MTA_2"),
        ],
        vehicle_responses=[
            make_response_row(
                1,
                make_response_body([make_vehicle_activity(stop="MTA_2")]),
                1440,
                ROUTE_ID,
            )
        ],
        borough_shapes=[(1, "Queens", boundary)],
        nta_shapes=[("N", None, boundary)],
        acs_tracts=[("01", 1, 10, 9, 10, 9, 10, 1, boundary), ("02", 1, 10, 1)],
        amenity_records=[(1, "school", "{}", make_geojson("Point", [-73.5, 40.5]))],
    )
    refresh.refresh_tables(Study(spark, data_dir), str(base_dir / "store"), "first")
    clusters_df = make_df(
        spark, schemas.STOP_CLUSTERS.ddl, [("1", 7, "leiden"), ("2", 8, "leiden")]
    )
    StoredTable.under(spark, str(base_dir / "store"), schemas.STOP_CLUSTERS).replace(
        clusters_df
    )
    return data_dir, base_dir / "store"


@pytest.fixture
def copied_store(city, tmp_path):
    return shutil.copytree(city[1], tmp_path / "store")


def test_reports_push_down_date_and_route_filters_and_leave_store_unchanged(
    spark, city, monkeypatch
):
    query_plans = []
    original_write = DataFrameWriter.parquet
    paths_before = sorted(city[1].rglob("*"))

    def capture_plan_and_write(writer, *args, **kwargs):
        query_plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert_rows_equal(
        reports.build_reports(
            spark, str(city[1]), date(2026, 3, 5), date(2026, 3, 5), ROUTE_ID
        ),
        [
            ("route_overview", ROUTE_ID, None, 1.0, "Low", None),
            ("route_activity", ROUTE_ID, naive_timestamp_at(1440), 1.0, None, None),
            ("stop_frequency", "1", None, 0.0, "Low", None),
            ("stop_frequency", "2", None, 1.0, "High", None),
            ("equity_overlay", "1", None, 0.2, "flagged", None),
            ("equity_overlay", "2", None, 0.0, "flagged", None),
            ("primary_clustering", "1", None, None, None, 7),
            ("primary_clustering", "2", None, None, None, 8),
        ],
    )
    position_plans = [plan for plan in query_plans if "vehicle_positions" in plan]
    assert all(
        re.search(r"PartitionFilters: .*collected_date#\d+ >= 2026-03-05", plan)
        for plan in position_plans
    )
    assert any(f"EqualTo(route_id,{ROUTE_ID})" in plan for plan in position_plans)
    assert sorted(city[1].rglob("*")) == paths_before


def test_plans_read_collected_positions_and_stored_clusters(spark, city):
    settings = Settings(tables_dir=str(city[1]))
    assert collect_sorted_rows(
        service.stop_frequency(spark, city[0], settings), "stop_id", "sightings"
    ) == [("1", 1), ("2", 2)]
    summary_df = network.cluster_summary(
        spark, city[0], list_members=False, settings=settings
    )
    assert_rows_equal(summary_df, [(7, 1, 1 / 3, "Low"), (8, 1, 2 / 3, "High")])


def test_builders_recompute_and_second_refresh_preserves_compaction(
    spark, city, copied_store
):
    store_dir = str(copied_store)
    wide_radius_df = access.build_proximity_scores(
        spark, city[0], store_dir, Settings(tables_dir=store_dir, walk_meters=800)
    )
    assert (
        collect_sorted_rows(wide_radius_df, "school_count") == [(1,), (1,)]
        and positions.compact(spark, store_dir).count() == 3
    )
    refresh.refresh_tables(
        Study(spark, city[0], Settings(tables_dir=store_dir)), store_dir, "second"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{store_dir}/proximity_scores"), "school_count"
    ) == [(0,), (1,)]
    assert spark.read.parquet(f"{store_dir}/vehicle_positions").count() == 3


def test_table_check_violations_are_counted_and_logged(spark, city, tmp_path):
    store_dir = shutil.copytree(
        city[1],
        tmp_path / "store",
        ignore=shutil.ignore_patterns("stops", "census_tracts"),
    )
    stop_rows = [
        ("1", "90", 180.0),
        ("x", "91", float("nan")),
        ("x", None, float("nan")),
        (None, "n/a", None),
    ]
    write_parquet(
        store_dir / "stops" / "part-0.parquet",
        "stop_id string, latitude string, longitude double",
        stop_rows,
    )
    write_parquet(
        store_dir / "stop_routes" / "part-x.parquet",
        schemas.STOP_ROUTES.ddl,
        [("y", "z"), ("y", "z"), (None, None)],
    )
    initial_log_count = spark.read.parquet(f"{store_dir}/monitoring_log").count()
    checks_df = monitoring.log_table_checks(
        spark, str(store_dir), refresh.TABLES, timestamp_at(0)
    )
    assert_rows_equal(
        checks_df.filter("result = 'fail'").select(
            "table_name", "rule_name", "violations"
        ),
        [
            ("stops", "columns", 4),
            ("stops", "required", 1),
            ("stops", "range", 2),
            ("stop_routes", "required", 1),
            ("stop_routes", "reference", 3),
            ("proximity_scores", "reference", 1),
            ("census_tracts", "columns", 7),
            ("tract_nta", "reference", 1),
        ],
    )
    assert (
        checks_df.count() == 32
        and spark.read.parquet(f"{store_dir}/monitoring_log").count()
        == initial_log_count + 32
    )


def test_volume_anomalies_are_logged_only_below_ratio_when_forecast_meets_minimum(
    spark, tmp_path
):
    hourly_rows = [
        ("half", timestamp_at(0), 2, 4.0),
        ("short", timestamp_at(0), 1, 4.0),
        ("quiet", timestamp_at(0), 0, 3.99),
    ]
    forecast_df = make_df(
        spark,
        "route_id string, hour_start timestamp, actual long, expected double",
        hourly_rows,
    )
    for _ in range(2):
        assert (
            monitoring.log_volume_anomalies(forecast_df, str(tmp_path), 0.5, 4).count()
            == 3
        )
    expected_detail = "Expected about 4.0 sightings in the hour, found 1"
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/monitoring_log"),
        [(naive_timestamp_at(60), "row_count", "short", "fail", expected_detail)],
    )
