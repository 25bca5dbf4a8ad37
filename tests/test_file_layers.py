"""Tests for reading downloaded GeoJSON and CSV files. All locations and malformed records are synthetic."""

import json
import math

import pytest

from fairstop.jobs.layers import LayerFiles, build_layers
from fairstop.sources.delimited import read_csv
from fairstop.sources.geojson import read_features
from tests.building import make_bbox_ring, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

COLUMNS = {"id": "string", "name": "string", "score": "double"}


def make_feature(geometry=None, **properties) -> dict:
    return {
        "type": "Feature",
        "properties": properties,
        "geometry": geometry or {"type": "Point", "coordinates": [1, 2]},
    }


def make_geojson_lines(ids, **properties) -> str:
    return "".join(
        json.dumps(make_feature(id=feature_id, **properties)) + "\n"
        for feature_id in ids
    )


def make_feature_collection(ids, **json_kwargs) -> str:
    return json.dumps(
        {
            "type": "FeatureCollection",
            "features": [make_feature(id=feature_id) for feature_id in ids],
        },
        **json_kwargs,
    )


def write_files(path, *texts) -> str:
    path.mkdir(exist_ok=True)
    for index, text in enumerate(texts):
        (path / f"part [{index}] 100%").write_text(text, encoding="utf-8")
    return str(path)


@pytest.mark.parametrize(
    ("texts", "ids", "unreadable"),
    [
        (
            [
                make_geojson_lines([0], unused=math.nan)
                + make_geojson_lines(range(1, 100))
            ],
            range(100),
            [],
        ),
        (
            [
                make_feature_collection(range(100), indent=2),
                make_geojson_lines(range(100, 150)),
            ],
            range(150),
            [],
        ),
        (
            [
                make_feature_collection(range(5), indent=1),
                make_geojson_lines(range(5, 105)),
                make_feature_collection([]),
                "",
            ],
            range(105),
            [],
        ),
        (
            [
                "\ufeff" + make_feature_collection([0], indent=1),
                "\ufeff" + make_geojson_lines([1]),
                make_feature_collection([2]) + "\n" + make_geojson_lines([3]),
            ],
            range(4),
            [],
        ),
        (
            [make_geojson_lines([0])[:30] + "\n" + make_geojson_lines(range(1, 100))],
            range(1, 100),
            [make_geojson_lines([0])[:30]],
        ),
        (
            ["cut off}\n" + make_geojson_lines([1]) + '{"a": 1}\n[]\n'],
            [1],
            ["[]", "cut off}", '{"a": 1}'],
        ),
        (
            ['{"features": [\n' + make_geojson_lines(range(3)).replace("\n", ",\n")],
            range(3),
            ['{"features": ['],
        ),
    ],
    ids=[
        "NaN first",
        "large collection",
        "small collection",
        "marks",
        "cut first line",
        "junk",
        "cut collection",
    ],
)
def test_every_feature_is_parsed_or_quarantined(
    spark, tmp_path, texts, ids, unreadable
):
    result = read_features(
        spark, write_files(tmp_path / "layer", *texts), {"id": "int"}
    )
    assert collect_sorted_rows(result.rows, "id") == [
        (feature_id,) for feature_id in ids
    ]
    assert collect_sorted_rows(result.unreadable, "record") == [
        (text,) for text in unreadable
    ]
    assert result.n_unreadable == len(unreadable)


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    first_csv = '\ufeffid,name,score\n007,"two\nlines, ""quoted""",0.5\n008,,n/a\n009,short\n,keyless,1\n'
    result = read_csv(
        spark,
        write_files(
            tmp_path / "csv", first_csv, "score,extra,name,id\r\n1,x,é,010\r\n", ""
        ),
        COLUMNS,
    )
    assert_rows_equal(
        result.rows,
        [("007", 'two\nlines, "quoted"', 0.5), ("008", None, None), ("010", "é", 1.0)],
    )
    assert collect_sorted_rows(result.unreadable, "reason") == [
        ("no_key",),
        ("wrong_field_count",),
    ]
    assert read_csv(spark, write_files(tmp_path / "empty", ""), COLUMNS).rows.isEmpty()
    with pytest.raises(ValueError, match="score"):
        read_csv(spark, write_files(tmp_path / "other", "id,name\n"), COLUMNS)


def test_build_layers_reads_files_and_overwrites_existing_tables(spark, tmp_path):
    header = "workers,outbound_workers,tract_id,median_income,households,zero_vehicle_households"
    estimates = f"{header},renter_households,burdened_households\n9,1,01,100,10,9,10,9\n9,1,02,100,10,1,10,9\n"
    health_features = [
        make_feature(amenity_id=1, section_330=True),
        make_feature(amenity_id=2, section_330=False),
        make_feature(),
    ]
    stops_df = make_df(
        spark,
        "stop_id string, latitude double, longitude double",
        [("in", 2.0, 1.0), ("out", 9.0, 9.0)],
    )

    def run_build(library_rows: str):
        amenity_paths = {
            "health": write_files(
                tmp_path / "health", "\n".join(map(json.dumps, health_features * 2))
            ),
            "library": write_files(
                tmp_path / "library",
                "longitude,latitude,name,amenity_id\n" + library_rows,
            ),
        }
        shapes = json.dumps(
            make_feature(
                {
                    "type": "Polygon",
                    "coordinates": [make_bbox_ring(0.99, 1.99, 1.01, 2.01)],
                },
                tract_id="01",
            )
        )
        tract_files = {
            "estimates": estimates,
            "shapes": shapes,
            "food": "tract_id,food_access_score\n01,0.25\n",
        }
        sources = LayerFiles(
            amenity_paths,
            *(write_files(tmp_path / name, text) for name, text in tract_files.items()),
        )
        return build_layers(stops_df, sources, str(tmp_path / "tables"))

    outside_stop_row = ("out", None, None, 0, 0, 0, 0, 0, 0, None, 0.0)
    assert_rows_equal(
        run_build("1,2,Main,3\n1,,Lost,4\n"),
        [("in", "01", True, 0, 0, 1, 1, 0, 0, 0.25, 4 / 13), outside_stop_row],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "tables" / "unreadable_records"))
    assert collect_sorted_rows(quarantined_df, "reason") == [
        ("no_key",),
        ("no_key",),
        ("no_place",),
    ]
    assert_rows_equal(
        run_build(""),
        [("in", "01", True, 0, 0, 1, 0, 0, 0, 0.25, 3 / 13), outside_stop_row],
    )
