"""Tests for loading CSV and GeoJSON files from disk. The feeds are synthetic and include deliberate edge cases."""

import json

import pytest

from fairstop.analysis import timetable as analysis
from fairstop.analysis.maps import summarize_shapes
from fairstop.jobs import maps, timetable
from fairstop.schemas import ROUTES, STOPS
from fairstop.settings import DEFAULTS, RouteSelection
from fairstop.sources import gtfs
from fairstop.sources.tables import StoredTable
from tests.building import Crash, make_bbox_ring, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

FIRST_FEED = {
    "routes": '\ufeff"route_id",agency_id,route_long_name\r\nQ44+,MTA NYCT,"a ""b"", ç "\r\nQ92,MTA NYCT,Shuttle\r\n'
    'Q92+,MTA NYCT,NA\r\nq1,MTA NYCT,Lower\r\n Q1,MTA NYCT,Blank\r\n,MTA NYCT,None\r\nB1,MTA NYCT,"two\nlines"\r\n',
    "trips": "route_id,trip_id\nQ44+,shared\nQ92,shuttle\nQ44+,\n",
    "stop_times": "trip_id,stop_id\nshared,007\nshared,007\nshared,\nshared,edge\nshuttle,8\n,9\n",
    "stops": "stop_id,stop_name,stop_lat,stop_lon\n007,NA, 40.51 ,-73.99\n007,Again,0,0\n"
    "edge,,40.5,-73.99\n8,Unused,1,1\n",
}
SECOND_FEED = {
    "routes": "route_long_name,route_id\nBack\\slash,QM1\n,Q06\n,Q06\n",
    "trips": "trip_id,route_id\nshared,Q06\nown,Q06\n",
    "stop_times": "stop_id,trip_id\n7,own\nghost,own\n",
    "stops": 'stop_lon,stop_lat,stop_id,stop_name\n1,1,007,Later feed\n"-73,9",95,7,Lost\n',
}


def make_feature(geometry, **properties) -> dict:
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_polygon(*rings) -> dict:
    return {"type": "Polygon", "coordinates": rings}


@pytest.fixture
def feeds(tmp_path):
    for feed_name, files in (("first", FIRST_FEED), ("second", SECOND_FEED)):
        (tmp_path / feed_name).mkdir()
        for name, text in files.items():
            (tmp_path / feed_name / f"{name}.txt").write_bytes(text.encode())
    return [str(tmp_path / "first"), str(tmp_path / "second")]


@pytest.fixture
def boundaries(tmp_path):
    inner_polygon = make_polygon(make_bbox_ring(-74, 40.5, -73.98, 40.52))
    outer_polygon = make_polygon(make_bbox_ring(-74.01, 40.49, -73.97, 40.53))
    features = [
        make_feature(outer_polygon, boroname="Queensmoor – 東"),
        *[make_feature(inner_polygon, boroname="Queens")] * 2,
    ]
    path = tmp_path / "boroughs.geojson"
    path.write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": features},
            indent=1,
            ensure_ascii=False,
        )
    )
    return str(path)


def test_routes_are_selected_exactly_and_prefixed_by_agency(spark, feeds, tmp_path):
    expected = [
        ("MTA NYCT_Q44+", 'a "b", ç ', True),
        ("MTA NYCT_Q92+", "NA", True),
        ("MTABC_QM1", "Back\\slash", True),
        ("MTABC_Q06", None, True),
        ("MTABC_Q06", None, True),
    ]
    for _ in range(2):
        assert_rows_equal(
            timetable.load_routes(spark, feeds, str(tmp_path / "routes")), expected
        )


def test_custom_route_pattern_is_anchored_at_start(spark, feeds, tmp_path):
    routes_df = timetable.load_routes(
        spark,
        feeds,
        str(tmp_path / "routes"),
        RouteSelection(pattern="B|M", excluded=()),
    )
    assert_rows_equal(routes_df, [("MTA NYCT_B1", "two\nlines", True)])


def test_feed_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "trips.txt").write_text("trip_id\n1\n")
    with pytest.raises(ValueError, match="route_id"):
        gtfs.read_feeds(spark, [str(tmp_path)], "trips")


def test_trip_id_shared_by_two_feeds_links_both_routes(spark, feeds):
    schedule_dfs = (
        gtfs.read_feeds(spark, feeds, name)
        for name in ("routes", "trips", "stop_times")
    )
    assert_rows_equal(
        analysis.build_stop_routes_by_feed(*schedule_dfs, DEFAULTS.routes),
        [
            ("007", "MTA NYCT_Q44+", True),
            ("edge", "MTA NYCT_Q44+", True),
            ("007", "MTABC_Q06", False),
            ("edge", "MTABC_Q06", False),
            ("7", "MTABC_Q06", True),
            ("ghost", "MTABC_Q06", True),
        ],
    )


def test_scope_by_feed_drops_cross_feed_links(spark, feeds, tmp_path):
    stop_routes_df = timetable.load_stop_routes(
        spark, feeds, str(tmp_path / "links"), RouteSelection(scope_by_feed=True)
    )
    assert_rows_equal(
        stop_routes_df,
        [
            ("007", "MTA NYCT_Q44+"),
            ("edge", "MTA NYCT_Q44+"),
            ("7", "MTABC_Q06"),
            ("ghost", "MTABC_Q06"),
        ],
    )


def test_configured_null_tokens_are_read_as_null(spark, feeds):
    routes_df = gtfs.read_feeds(spark, feeds, "routes", null_tokens=["NA"])
    assert collect_sorted_rows(
        routes_df.filter("route_id = 'Q92+'"), "route_long_name"
    ) == [(None,)]


def test_load_stops_recovers_from_crash_between_writes(
    spark, feeds, boundaries, tmp_path, monkeypatch
):
    def crash(*_):
        raise Crash

    output_paths = str(tmp_path / "stop_routes"), str(tmp_path / "stops")
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(analysis, "stop_table", crash)
        timetable.load_stops(spark, feeds, boundaries, *output_paths)
    stops_df = timetable.load_stops(spark, feeds, boundaries, *output_paths)
    assert stops_df.dtypes == list(STOPS.columns.items())
    assert_rows_equal(
        stops_df,
        [
            ("007", "NA", "Queens", 40.51, -73.99, {"lon": -73.99, "lat": 40.51}),
            ("edge", None, None, 40.5, -73.99, {"lon": -73.99, "lat": 40.5}),
            ("7", "Lost", None, 95.0, None, None),
        ],
    )
    assert spark.read.parquet(output_paths[0]).count() == 6


def test_files_are_split_into_partitions_and_preserve_line_order(
    spark, feeds, tmp_path
):
    (tmp_path / "stops.txt").write_text(
        "stop_id\n" + "".join(f"stop{n}\n" for n in range(1, 501))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        stops_df = gtfs.read_feeds(spark, [str(tmp_path)], "stops")
        assert_rows_equal(
            stops_df.select("stop_id", "line_no"),
            [(f"stop{n}", n) for n in range(1, 501)],
        )
        (tmp_path / "routes.txt").write_text("route_id\n" + "Q1\n" * 500)
        route_dfs = [
            gtfs.read_feeds(spark, [str(tmp_path)], "routes", quoted_newlines=multiline)
            for multiline in (None, False, True)
        ]
        assert [
            df.selectExpr("spark_partition_id()").distinct().count() > 1
            for df in route_dfs
        ] == [True, True, False]
        assert ("two\nlines",) in collect_sorted_rows(
            gtfs.read_feeds(spark, feeds, "routes"), "route_long_name"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_merge_routes_is_idempotent(spark, tmp_path):
    existing_rows = [
        ("same", "S", True),
        ("same", "Z", None),
        ("renamed", "Old", True),
        ("gone", "G", True),
        ("idle", "I", None),
    ]
    table = StoredTable(spark, str(tmp_path / "routes"), ROUTES)
    table.replace(make_df(spark, ROUTES.ddl, existing_rows))
    incoming_df = make_df(
        spark,
        ROUTES.ddl,
        [("same", "S", True), ("renamed", None, True), ("new", "N", True)],
    )
    expected = [
        ("same", "S", True, "unchanged"),
        ("renamed", None, True, "updated"),
        ("new", "N", True, "inserted"),
        ("gone", "G", False, "retired"),
        ("idle", "I", False, "unchanged"),
    ]
    assert_rows_equal(timetable.merge_routes(incoming_df, table.path), expected)
    assert_rows_equal(
        timetable.merge_routes(incoming_df, table.path),
        [(*row[:3], "unchanged") for row in expected],
    )
    assert_rows_equal(table.read(), [row[:3] for row in expected])


def test_conform_stops_validates_every_row_and_quarantines_missing_ids(spark, tmp_path):
    verdict_by_row = {
        (None, "1", "1"): "no_id",
        ("a", " 1e1 ", "+.5"): "ok",
        ("a", "2", "2"): "superseded",
        ("b", None, "n/a"): "missing_coordinate",
        ("c", "NaN", "1"): "bad_number",
        ("d", "1d", "1"): "bad_number",
        ("e", "1e999", "1"): "bad_number",
        ("f", "90", "180.01"): "out_of_range",
    }
    raw_df = make_df(
        spark,
        "gtfs_stops",
        [
            (stop_id, 0, n, None, lat, lon)
            for n, (stop_id, lat, lon) in enumerate(verdict_by_row)
        ],
    )
    verdicts_df = timetable.conform_stops(
        raw_df, str(tmp_path / "stops"), str(tmp_path / "rejected")
    )
    assert collect_sorted_rows(verdicts_df, "line_no", "verdict") == list(
        enumerate(verdict_by_row.values())
    )
    stops_df = spark.read.parquet(str(tmp_path / "stops"))
    assert stops_df.dtypes == list(STOPS.columns.items()) and stops_df.count() == 6
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "line_no"
    ) == [(0,)]


def test_map_layers_load_from_feature_collections_and_json_lines(
    spark, boundaries, tmp_path
):
    multipolygon = {
        "type": "MultiPolygon",
        "coordinates": [
            [make_bbox_ring(0, 0, 4, 4), make_bbox_ring(1, 1, 2, 2)],
            [make_bbox_ring(5, 5, 6, 7)],
        ],
    }
    (tmp_path / "ntas").write_text(
        json.dumps(
            {"features": [make_feature(multipolygon, nta_code="N1", nta_name="Öst")]}
        )
    )
    tract_features = [
        make_feature(None, tract_id="01"),
        make_feature({"type": "Point", "coordinates": [1, 2]}, tract_id="02"),
    ]
    (tmp_path / "tracts").write_text("\n".join(map(json.dumps, tract_features)))
    shapes_df = maps.load_map_layers(
        spark,
        boundaries,
        *(str(tmp_path / name) for name in ("ntas", "tracts", "shapes")),
    )
    assert (
        shapes_df.filter("layer = 'borough' AND geometry_type = 'Polygon'").count() == 3
    )
    assert collect_sorted_rows(shapes_df.filter("layer = 'nta'"), "shape") == [
        (multipolygon["coordinates"],)
    ]
    assert_rows_equal(
        summarize_shapes(shapes_df.filter("layer != 'borough'")),
        [
            ("nta", "N1", "Öst", "MultiPolygon", 2, 1, 15, 0.0, 0.0, 6.0, 7.0),
            ("tract", "01", *[None] * 9),
            ("tract", "02", *[None] * 9),
        ],
    )


def test_export_overlay_writes_valid_geojson_and_overwrites_previous_export(
    spark, tmp_path
):
    shell = make_bbox_ring(0, 0, 4, 4)
    hole = make_bbox_ring(1, 1, 2, 2)
    reversed_winding_json = json.dumps(make_polygon(shell[::-1], hole))
    stops_df = make_df(
        spark,
        "stop_id string, latitude double, longitude double",
        [("007", 2.0, 3.0), ("lost", None, 3.0)],
    )
    overlay_df = stops_df.selectExpr(
        "stop_id", "double(NULL) AS composite_score", "false AS flagged"
    )
    for tract_id in ("old", "01"):
        rows = [
            (tract_id, True, reversed_winding_json),
            ("02", False, reversed_winding_json),
            ("03", True, None),
        ]
        tracts_df = make_df(
            spark, "tract_id string, transit_dependent boolean, geometry string", rows
        )
        maps.export_overlay(tracts_df, overlay_df, stops_df, str(tmp_path))

    def read_exported_features(layer):
        part_files = (tmp_path / layer).glob("part-*")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    expected_geometry = {"type": "MultiPolygon", "coordinates": [[shell, hole[::-1]]]}
    expected_stop = make_feature(
        {"type": "Point", "coordinates": [3, 2]},
        stop_id="007",
        composite_score=None,
        flagged=False,
    )
    assert (read_exported_features("tracts"), read_exported_features("stops")) == (
        [make_feature(expected_geometry, tract_id="01")],
        [expected_stop],
    )
