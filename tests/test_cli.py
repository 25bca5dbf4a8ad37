"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from fairstop.cli import main
from fairstop.settings import DEFAULTS, Settings
from tests.building import (
    make_response_body,
    make_vehicle_activity,
    make_response_row,
    write_parquet,
)
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    "arguments",
    ["collect --routes r --out-dir o", "stream positions --landing l", "plan unknown"],
)
def test_missing_or_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_end_to_end_from_feed_files_to_monitoring_log(spark, tmp_path):
    (tmp_path / "routes.txt").write_text(
        "route_id,agency_id\nX1,MTA NYCT\nX2,MTA NYCT\nQ1,MTA NYCT\n"
    )
    response_rows = [
        make_response_row(
            i,
            make_response_body([make_vehicle_activity()]),
            minutes=i,
            route=f"MTA NYCT_X{route}",
        )
        for i, route in enumerate("112")
    ]
    write_parquet(
        tmp_path / "landing" / "first.parquet", "vehicle_responses", response_rows
    )
    path_args = f"--routes {tmp_path}/tables/routes --out-dir {tmp_path}/tables"
    for command in (
        f"load-routes --feeds {tmp_path} --pattern X --exclude X2 --target {tmp_path}/tables/routes",
        f"collect --responses {tmp_path}/landing {path_args}",
        f"stream positions --landing {tmp_path}/landing --checkpoint {tmp_path}/progress --once {path_args}",
    ):
        main(command.split())
    assert spark.read.parquet(f"{tmp_path}/tables/vehicle_positions").count() == 2

    main(f"compact --out-dir {tmp_path}/tables".split())
    main(f"check-health --days 2026-03-04 2026-03-06 {path_args}".split())
    assert spark.read.parquet(f"{tmp_path}/tables/vehicle_positions").count() == 1
    log_df = spark.read.parquet(f"{tmp_path}/tables/monitoring_log").filter(
        "check_type = 'row_count'"
    )
    assert collect_sorted_rows(log_df, "detail") == [
        (f"Expected 96 rows in last 24h, found {row_count}",) for row_count in (0, 1)
    ]


def test_plan_command_accepts_plan_specific_options(spark, tiny_data_dir, tmp_path):
    main(
        [
            "plan",
            "route_overview",
            "--data-dir",
            tiny_data_dir,
            "--tier",
            "High",
            "--result",
            f"{tmp_path}/high",
        ]
    )
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/high"), "service_quality_tier"
        )
    ) == {("High",)}


def test_loads_settings_from_toml(tmp_path):
    (tmp_path / "study.toml").write_text(
        'walk_meters = 800\nredesign_at = 2025-06-29\n[routes]\npattern = "B"\n'
    )
    settings = Settings.from_toml(str(tmp_path / "study.toml"))
    assert (settings.walk_meters, settings.routes.pattern) == (800, "B")
    assert settings.redesign_at == datetime(2025, 6, 29, tzinfo=UTC)
    assert settings.access_weights == DEFAULTS.access_weights
