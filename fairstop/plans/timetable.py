"""Validation and maintenance of the GTFS timetable feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import timetable, validation
from fairstop.jobs import timetable as jobs
from fairstop.plans.outputs import resolve_output_dir
from fairstop.schemas import REJECTED_STOPS, ROUTES
from fairstop.settings import DEFAULTS, Settings
from fairstop.sources.tables import StoredTable
from fairstop.study import Study


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing ids and referential integrity violations per feed and rule, for review before loading."""
    study = Study(spark, data_dir)
    return validation.check_feeds(*study.schedule, study.read("gtfs_stops"))


def feed_scoped_stop_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stop-route pairs, flagging those that match within one feed rather than via an id shared across feeds."""
    return timetable.build_stop_routes_by_feed(
        *Study(spark, data_dir).schedule, settings.routes
    )


def conform_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all feed stops in the stops schema, and report whether each raw row was used and, if not, why."""
    output_dir = resolve_output_dir(spark, out_dir)
    raw_stops = Study(spark, data_dir).read("gtfs_stops")
    return jobs.conform_stops(
        raw_stops, f"{output_dir}/feed_stops", f"{output_dir}/{REJECTED_STOPS.name}"
    )


def merge_routes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the feeds' routes into the routes table, soft-deleting routes no longer in the feeds.

    If the routes table does not exist, it is initialized from the stored route list in `data_dir`.
    """
    study = Study(spark, data_dir)
    table = StoredTable.under(spark, resolve_output_dir(spark, out_dir), ROUTES)
    table.recover()
    if not table.exists():
        table.replace(study.read("stored_routes"))
    return jobs.merge_routes(
        timetable.build_route_table(study.read("gtfs_routes"), settings.routes),
        table.path,
    )
