"""Ingestion of landed responses and maintenance of the position history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import positions
from fairstop.jobs import positions as jobs
from fairstop.plans.outputs import resolve_output_dir
from fairstop.schemas import REJECTED_ACTIVITIES
from fairstop.session import run_concurrently
from fairstop.settings import DEFAULTS, Settings
from fairstop.sources.inputs import input_path
from fairstop.sources.scratch import materialize
from fairstop.sources.siri import parse_activities
from fairstop.sources.tables import StoredTable
from fairstop.study import Study


def active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes to poll: all stored routes that are not soft-deleted."""
    return positions.active_routes(Study(spark, data_dir).read("stored_routes"))


def collect_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append positions from the landed responses of active routes, and return the appended rows."""
    study = Study(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    report = jobs.collect(
        study.read("vehicle_responses"), study.read("stored_routes"), output_dir
    )
    return positions.with_lineage(report.rows)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll's outcome, distinguishing failed and malformed responses from those with no buses."""
    outcomes = positions.response_outcomes(
        Study(spark, data_dir).read("vehicle_responses")
    )
    return outcomes.select(
        "response_id", "route_id", "collected_at", "outcome", "activity_count"
    )


def rejected_activities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine vehicle activities on any route that cannot be converted to positions, with the rejection reason."""
    activities = parse_activities(Study(spark, data_dir).read("vehicle_responses"))
    rejected = positions.with_collected_date(activities.filter("reason IS NOT NULL"))
    rejected = materialize(REJECTED_ACTIVITIES.conform(rejected))
    StoredTable.under(
        spark, resolve_output_dir(spark, out_dir), REJECTED_ACTIVITIES
    ).append_missing(rejected)
    return rejected.drop("collected_date")


def ingest_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows written per route and time slot. More rows than positions or buses indicates retries or reruns."""
    return positions.ingest_counts(Study(spark, data_dir, settings).positions)


def resolve_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each position with the status and name of its route and next stop, keeping unmatched rows."""
    study = Study(spark, data_dir, settings)
    return positions.enrich_positions(study.positions, study.routes, study.feed_stops)


def backfill_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the history, backfill missing positions from landed responses, and return the inserted rows."""
    study = Study(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    jobs.import_history(spark, input_path(data_dir, "vehicle_positions"), output_dir)
    return jobs.backfill(
        study.read("vehicle_responses"), study.read("stored_routes"), output_dir
    )


def compact_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the history, rewrite it without duplicates from retries and reruns, and return the result."""
    output_dir = resolve_output_dir(spark, out_dir)
    jobs.import_history(spark, input_path(data_dir, "vehicle_positions"), output_dir)
    return jobs.compact(spark, output_dir)


def upsert_daily_stop_service(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the daily service table from the history, then update the dates affected by landed responses."""
    study = Study(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    parsed = positions.parse_positions_from_responses(
        study.read("vehicle_responses"), study.read("stored_routes")
    )
    new_positions, _ = run_concurrently(
        spark,
        lambda: materialize(
            positions.with_collected_date(parsed).select(study.positions.columns)
        ),
        lambda: jobs.update_daily_service(study.positions, output_dir),
    )
    return jobs.update_daily_service(
        study.positions.unionByName(new_positions), output_dir, new_positions
    )
