"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from fairstop.analysis import timetable
from fairstop.analysis.positions import parse_positions_from_responses
from fairstop.plans.catalog import all_plans
from fairstop.settings import DEFAULTS
from fairstop.study import Study


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "build_recommendations",
        "neighborhood_scorecard",
        "nearest_amenities",
        "check_gaps",
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(
    spark, tiny_data_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    plans.append(get_physical_plan(all_plans()[name](spark, tiny_data_dir)))
    assert len(plans) > 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", "".join(plans)
    )


def test_responses_are_parsed_once_and_never_shuffled(spark, tiny_data_dir):
    study = Study(spark, tiny_data_dir)
    plan = get_physical_plan(
        parse_positions_from_responses(
            study.read("vehicle_responses"), study.read("stored_routes")
        )
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_data_dir):
    plan = get_physical_plan(all_plans()["stop_sighting_gaps"](spark, tiny_data_dir))
    assert (
        "ReadSchema: struct<vehicle_id:string,next_stop_ref:string,collected_at:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(vehicle_id), IsNotNull(next_stop_ref)]" in plan


def test_stop_times_are_not_shuffled_before_broadcast_join(spark, tiny_data_dir):
    plan = get_physical_plan(
        timetable.stop_routes(*Study(spark, tiny_data_dir).schedule, DEFAULTS.routes)
    )
    join_index, scan_index = (
        plan.index("BroadcastHashJoin"),
        re.search(r"FileScan parquet \[trip_id#\d+,stop_id", plan).start(),
    )
    assert join_index < scan_index and "Exchange" not in plan[join_index:scan_index]
