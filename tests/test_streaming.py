"""Tests for streaming queries with late data, duplicate rows and a simulated crash before each commit."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from fairstop.analysis.census import build_polygon_index
from fairstop.analysis.positions import with_lineage
from fairstop.schemas import VEHICLE_POSITIONS
from fairstop.sources.inputs import stream_input
from fairstop.sources.tables import StoredTable
from fairstop.streaming import monitoring, positions, service
from fairstop.streaming.runs import StreamRun
from tests.building import (
    Crash,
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
)
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands rows, crashes the stream after the write and restarts it to replay the batch."""
    file_counter = count()

    def crash(_):
        raise Crash

    def run_with_replay(
        start_query, rows, *static_inputs, source="vehicle_positions"
    ) -> str:
        write_parquet(
            tmp_path / "landing" / f"{next(file_counter)}.parquet", source, rows
        )
        stream_df = stream_input(spark, str(tmp_path / "landing"), source)
        out_dir = str(tmp_path / "tables")
        run_config = StreamRun(str(tmp_path / "progress"))
        with pytest.raises(StreamingQueryException, match="Crash"):
            start_query(
                stream_df,
                *static_inputs,
                out_dir,
                replace(run_config, after_batch=crash),
            ).awaitTermination()
        start_query(stream_df, *static_inputs, out_dir, run_config).awaitTermination()
        return out_dir

    return run_with_replay


def make_active_routes_loader(spark, *route_ids):
    return lambda: make_df(
        spark, "stored_routes", [(route_id, None, True) for route_id in route_ids]
    )


def test_collection_is_exactly_once_and_filters_by_active_routes(spark, deliver):
    first_batch = [
        make_response_row(1, make_response_body([make_vehicle_activity()])),
        make_response_row(2, make_response_body([make_vehicle_activity()]), route="B"),
        make_response_row(3, "cut off {"),
    ]
    deliver(
        positions.start_collection,
        first_batch,
        make_active_routes_loader(spark, "A"),
        source="vehicle_responses",
    )
    second_batch = [
        make_response_row(
            4,
            make_response_body([make_vehicle_activity(), make_vehicle_activity()]),
            minutes=-5000,
            route="B",
        )
    ]
    out_dir = deliver(
        positions.start_collection,
        second_batch,
        make_active_routes_loader(spark, "A", "B"),
        source="vehicle_responses",
    )
    positions_df = with_lineage(
        StoredTable.under(spark, out_dir, VEHICLE_POSITIONS).read()
    )
    assert collect_sorted_rows(positions_df, "response_id", "activity_index") == [
        (1, 0),
        (4, 0),
        (4, 1),
    ]


def test_late_row_does_not_overwrite_newer_position(spark, deliver):
    deliver(
        positions.start_latest_positions,
        [
            make_position_row("a", 30),
            make_position_row("b", 30, stop=None),
            make_position_row("c", 0, bus="b2"),
        ],
    )
    second_batch = [
        make_position_row("z", 29),
        make_position_row("no fix", 45, lat=0.0, lon=0.0),
        make_position_row("d", 1, bus="b2"),
    ]
    latest_df = positions.read_latest_positions(
        spark, deliver(positions.start_latest_positions, second_batch)
    )
    assert collect_sorted_rows(
        latest_df, "vehicle_id", "position_id", "next_stop_ref"
    ) == [("b2", "d", "MTA_1"), ("bus1", "b", None)]


def test_route_activity_deduplicates_vehicles_regardless_of_lateness(spark, deliver):
    out_dir = deliver(
        service.start_route_activity,
        [make_position_row(1, 0), make_position_row(2, 5000, bus=None)],
    )
    assert_rows_equal(
        service.read_route_activity(spark, out_dir),
        [("A", naive_timestamp_at(0), 1), ("A", naive_timestamp_at(4995), 0)],
    )
    deliver(
        service.start_route_activity,
        [make_position_row(3, 14), make_position_row(4, 1, bus="bus2")],
    )
    assert_rows_equal(
        service.read_route_activity(spark, out_dir),
        [("A", naive_timestamp_at(0), 2), ("A", naive_timestamp_at(4995), 0)],
    )


def test_closed_slot_is_emitted_once_and_never_updated(spark, tmp_path):
    def run_batch(file_name, rows):
        write_parquet(tmp_path / "landing" / file_name, "vehicle_positions", rows)
        stream_df = stream_input(spark, str(tmp_path / "landing"), "vehicle_positions")
        service.start_closed_slots(
            stream_df, str(tmp_path), StreamRun(str(tmp_path / "progress"))
        ).awaitTermination()
        return service.read_closed_slots(spark, str(tmp_path))

    assert_rows_equal(
        run_batch("first", [make_position_row(1, 0), make_position_row(2, 30)]), []
    )
    on_time_rows = [
        make_position_row(3, 1),
        make_position_row(4, 2, bus="bus2"),
        make_position_row(5, 45),
    ]
    assert_rows_equal(
        run_batch("second", on_time_rows), [("A", naive_timestamp_at(0), 2)]
    )
    assert_rows_equal(
        run_batch("third", [make_position_row(6, 3, bus="too late")]),
        [("A", naive_timestamp_at(0), 2)],
    )


def test_stop_frequency_divides_by_all_observed_slots(spark, deliver):
    load_routes = make_active_routes_loader(spark, "A")
    first_batch = [
        make_response_row(
            1,
            make_response_body(
                [make_vehicle_activity(), make_vehicle_activity(None, "2")]
            ),
        ),
        make_response_row(2, "cut off {", minutes=15),
    ]
    deliver(
        service.start_stop_frequency,
        first_batch,
        load_routes,
        source="vehicle_responses",
    )
    second_batch = [
        make_response_row(3, make_response_body([make_vehicle_activity()]), minutes=5),
        make_response_row(
            4, make_response_body([make_vehicle_activity(stop=None)]), minutes=3000
        ),
    ]
    out_dir = deliver(
        service.start_stop_frequency,
        second_batch,
        load_routes,
        source="vehicle_responses",
    )
    assert_rows_equal(
        service.read_stop_frequency(spark, out_dir),
        [("1", 1, 0.5, naive_timestamp_at(5)), ("2", 0, 0.0, naive_timestamp_at(0))],
    )


def test_neighborhood_service_counts_covered_positions_by_hour(spark, deliver):
    polygon = make_geojson("Polygon", [make_bbox_ring(-73.51, 40.5, -73.49, 40.51)])
    nta_index = build_polygon_index(
        make_df(spark, "nta_shapes", [("N1", None, polygon)]), "nta_code"
    )
    deliver(
        service.start_neighborhood_service,
        [make_position_row(1, 0), make_position_row(2, 15, lat=41.0)],
        nta_index,
    )
    out_dir = deliver(
        service.start_neighborhood_service,
        [make_position_row(3, 1, route="B"), make_position_row(4, 59)],
        nta_index,
    )
    assert_rows_equal(
        service.read_neighborhood_service(spark, out_dir),
        [("N1", naive_timestamp_at(0), 2, 2)],
    )


def test_late_rows_shorten_and_retract_gap_alerts(spark, deliver):
    load_routes = make_active_routes_loader(spark, "A", "never seen")
    rows = [
        make_position_row(1, 1380),
        make_position_row(2, 1530),
        make_position_row(3, 1590, route="inactive"),
    ]
    out_dir = deliver(monitoring.start_gap_alerts, rows, load_routes)
    assert_rows_equal(
        monitoring.read_gap_alerts(spark, out_dir),
        [
            ("A", naive_timestamp_at(1395), 9, False),
            ("A", naive_timestamp_at(1545), 4, True),
        ],
    )
    deliver(
        monitoring.start_gap_alerts,
        [make_position_row(4, 1425), make_position_row(5, 1560)],
        load_routes,
    )
    assert_rows_equal(
        monitoring.read_gap_alerts(spark, out_dir),
        [("A", naive_timestamp_at(1440), 6, False)],
    )


def test_rolling_volume_spans_midnight_and_passes_at_96(spark, deliver):
    slots = range(48, 144)
    deliver(
        monitoring.start_rolling_volume,
        [make_position_row(slot, 15 * slot) for slot in slots if slot >= 90],
    )
    out_dir = deliver(
        monitoring.start_rolling_volume,
        [make_position_row(slot, 15 * slot) for slot in slots if slot < 95],
    )
    counts_by_hour = {
        hour: sum(4 * (hour - 24) <= slot < 4 * hour for slot in slots)
        for hour in range(72)
    }
    expected = [
        ("A", naive_timestamp_at(60 * hour), n, "pass" if n == 96 else "fail")
        for hour, n in counts_by_hour.items()
        if n
    ]
    assert_rows_equal(monitoring.read_rolling_volume(spark, out_dir), expected)


def corrupt_partitions(partitions) -> None:
    """Overwrite the partitions' Parquet files with invalid bytes so that any batch reading them fails."""
    for file in (
        file for partition in partitions for file in partition.glob("*.parquet")
    ):
        file.write_bytes(b"not to be read")


def test_single_slot_batch_reads_and_rewrites_only_its_hour_partition(
    spark, deliver, tmp_path
):
    deliver(
        service.start_route_activity,
        [make_position_row(slot, 15 * slot) for slot in range(96)],
    )
    noon_partition = f"hour={int(timestamp_at(720).timestamp()) // 3600}"
    other_partitions = [
        path
        for path in (tmp_path / "tables").glob("route_activity*/hour=*")
        if path.name != noon_partition
    ]
    corrupt_partitions(other_partitions)
    files_before = [sorted(path.iterdir()) for path in other_partitions]
    deliver(service.start_route_activity, [make_position_row("late", 721, bus="bus2")])
    assert (
        len(other_partitions) == 2 * 23
        and [sorted(path.iterdir()) for path in other_partitions] == files_before
    )
    activity_df = spark.read.parquet(
        str(tmp_path / "tables" / "route_activity" / noon_partition)
    )
    assert collect_sorted_rows(activity_df, "vehicle_count") == [(1,), (1,), (1,), (2,)]


def test_gap_alerts_do_not_reread_earlier_date_partitions(spark, deliver, tmp_path):
    load_routes = make_active_routes_loader(spark, "A")
    alerts_dir = tmp_path / "tables" / "gap_alerts"
    deliver(
        monitoring.start_gap_alerts,
        [
            make_position_row(1, 0),
            make_position_row(2, 1410),
            make_position_row(3, 1500),
        ],
        load_routes,
    )
    corrupt_partitions([alerts_dir / "ended_on=2026-03-04"])
    deliver(
        monitoring.start_gap_alerts,
        [make_position_row(4, 1455), make_position_row(5, 2880)],
        load_routes,
    )
    recent_alerts_df = StoredTable(spark, str(alerts_dir), monitoring.GAP_ALERTS).read(
        ["2026-03-05", "2026-03-06"]
    )
    assert collect_sorted_rows(
        recent_alerts_df.filter("alert"), "gap_start", "missed_slots"
    ) == [(naive_timestamp_at(1515), 91)]
