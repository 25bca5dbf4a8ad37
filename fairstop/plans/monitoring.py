"""Health and data quality checks for position collection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import monitoring, patterns, validation
from fairstop.jobs.monitoring import log_health_checks, log_volume_anomalies
from fairstop.plans.outputs import resolve_output_dir
from fairstop.settings import DEFAULTS, Settings
from fairstop.sources.inputs import input_path
from fairstop.study import Study


def run_health_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the volume, gap and range checks for `days` (default: all), and append the results to the monitoring log."""
    study = Study(spark, data_dir, settings)
    return log_health_checks(
        study.positions, study.routes, resolve_output_dir(spark, out_dir), days
    )


def check_row_count(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that each active route was collected 96 times in the 24 hours before `as_of` (default: end of history)."""
    study = Study(spark, data_dir, settings)
    return monitoring.check_row_count(study.positions, study.routes, as_of)


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_share: float = 0.5,
    min_expected: float = 4.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each route's hourly volume on the last day with its forecast.

    Hours far below the forecast are written to the monitoring log.
    """
    forecast = patterns.forecast_last_day(
        Study(spark, data_dir, settings).positions, settings.time_zone
    )
    return log_volume_anomalies(
        forecast, resolve_output_dir(spark, out_dir), min_share, min_expected
    )


def check_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find all collection gaps, per active route and across the whole dataset."""
    study = Study(spark, data_dir, settings)
    return monitoring.check_gaps(study.positions, study.routes)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report range and key violations in the positions table, and compare its stored and declared schemas."""
    study = Study(spark, data_dir)
    raw_positions = spark.read.parquet(input_path(data_dir, "vehicle_positions"))
    return validation.check_positions(
        raw_positions, study.read("stored_routes"), study.read("gtfs_stops")
    )


def frozen_buses(
    spark: SparkSession,
    data_dir: str,
    min_minutes: int = monitoring.FROZEN_AFTER_MINUTES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect periods in which a bus repeatedly reports identical coordinates, inflating one stop's frequency."""
    return monitoring.frozen_buses(
        Study(spark, data_dir, settings).positions, min_minutes
    )


def sweep_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many active routes responded, the duration and late arrivals for each 15-minute polling cycle."""
    study = Study(spark, data_dir)
    return monitoring.sweep_health(
        study.read("vehicle_responses"), study.read("stored_routes")
    )
