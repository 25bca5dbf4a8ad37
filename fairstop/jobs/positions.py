"""Collect, backfill, compact and aggregate the position history stored under one output directory."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.analysis import positions, service
from fairstop.schemas import (
    COLLECTED_RESPONSES,
    DAILY_STOP_SERVICE,
    FAILED_POLLS,
    IMPORTED_FILES,
    REJECTED_ACTIVITIES,
    VEHICLE_POSITIONS,
)
from fairstop.session import run_concurrently
from fairstop.sources.inputs import INPUT_SCHEMAS
from fairstop.sources.scratch import materialize_with_metrics
from fairstop.sources.siri import parse_activities
from fairstop.sources.tables import StoredTable, collect_distinct_dates

logger = logging.getLogger(__name__)

MIN_ROWS_PER_FILE = 20_000


@dataclass(frozen=True)
class CollectionReport:
    """Counts of appended positions, quarantined activities, and failed or malformed responses.

    `rows` holds the appended positions.
    """

    appended: int
    rejected: int
    failed: int
    malformed: int
    rows: DataFrame | None = field(default=None, compare=False, repr=False)


def collect(responses: DataFrame, routes: DataFrame, out_dir: str) -> CollectionReport:
    """Parse positions from the responses for active routes and append them to the history.

    Bad input never fails the job: invalid activities go to a quarantine table and bad responses to the failed
    polls table. Responses that produced positions are recorded in an ingestion log, so collecting them again is
    idempotent, even if compaction has since removed their rows.
    """
    spark = responses.sparkSession
    activities, metrics = materialize_with_metrics(
        positions.with_collected_date(
            parse_activities(positions.filter_active_routes(responses, routes))
        ),
        rejected=F.count("reason"),
        failed=F.expr("count_if(outcome = 'failed')"),
        malformed=F.expr("count_if(outcome = 'malformed')"),
        days=F.collect_set("collected_date"),
        first=F.expr("min(unix_micros(collected_at))"),
        last=F.expr("max(unix_micros(collected_at))"),
    )
    time_filter = F.col("collected_at").between(
        *(F.timestamp_micros(F.lit(metrics[key])) for key in ("first", "last"))
    )
    quarantine, failures = (
        StoredTable.under(spark, out_dir, spec)
        for spec in (REJECTED_ACTIVITIES, FAILED_POLLS)
    )
    (appended_df, appended_count), _ = run_concurrently(
        spark,
        lambda: _append_new_responses(
            positions.extract_valid_positions(activities),
            out_dir,
            metrics["days"],
            time_filter,
        ),
        lambda: _set_aside(activities, quarantine, failures),
    )
    report = CollectionReport(
        appended_count,
        metrics["rejected"],
        metrics["failed"],
        metrics["malformed"],
        appended_df,
    )
    if report.failed or report.malformed:
        logger.warning(
            "%d polls failed and %d were malformed; see %s",
            report.failed,
            report.malformed,
            failures.path,
        )
    logger.info(
        "Appended %d positions under %s; set %d activities aside",
        appended_count,
        out_dir,
        report.rejected,
    )
    return report


def import_history(spark: SparkSession, source: str, out_dir: str) -> int:
    """Import positions from the Parquet files at `source`, duplicates included, and return the number of new rows.

    Imported files are tracked by path, size and modification time, and skipped on later runs. The initial load avoids
    a shuffle if the input is already clustered by day well enough to average `MIN_ROWS_PER_FILE` rows per output file.
    """
    history, import_log = (
        StoredTable.under(spark, out_dir, spec)
        for spec in (VEHICLE_POSITIONS, IMPORTED_FILES)
    )
    source_df = spark.read.schema(INPUT_SCHEMAS["vehicle_positions"]).parquet(source)
    join_keys = list(IMPORTED_FILES.columns)
    # The binaryFile source returns one row per file, and opens no files unless their content is selected.
    source_files = (
        spark.read.format("binaryFile")
        .load(source)
        .select(*(f"_metadata.{name}" for name in join_keys))
    )
    new_files, metrics = materialize_with_metrics(
        source_files.join(import_log.read(), join_keys, "left_anti"),
        paths=F.collect_set("file_path"),
    )
    if not metrics["paths"]:
        return 0
    new_df = positions.with_collected_date(
        source_df.filter(F.col("_metadata.file_path").isin(metrics["paths"]))
    )
    if not history.exists() and _estimate_rows_per_file(new_df) >= MIN_ROWS_PER_FILE:
        history = StoredTable(spark, history.path, history.spec, rebalance=False)
    _, imported_count = history.append_missing(new_df)
    # Empty files create neither the history table nor the import log.
    if history.exists():
        import_log.append(new_files)
    return imported_count


def backfill(responses: DataFrame, routes: DataFrame, out_dir: str) -> DataFrame:
    """Insert one row per observation in `responses` that is missing from the history, and return the inserted rows."""
    history = StoredTable.under(responses.sparkSession, out_dir, VEHICLE_POSITIONS)
    history.recover()
    parsed_df = positions.with_collected_date(
        positions.parse_positions_from_responses(responses, routes)
    )
    candidates, candidate_metrics = materialize_with_metrics(
        parsed_df, days=F.collect_set("collected_date")
    )
    missing_df = positions.find_new_sightings(
        candidates, history.read(candidate_metrics["days"])
    )
    inserted_df, insert_metrics = materialize_with_metrics(
        missing_df, rows=F.count("*")
    )
    if insert_metrics["rows"]:
        history.append(inserted_df)
    logger.info("Backfilled %d positions into %s", insert_metrics["rows"], history.path)
    return inserted_df.drop("collected_date")


def compact(
    spark: SparkSession, out_dir: str, days: Collection[date] | None = None
) -> DataFrame:
    """Deduplicate and rewrite the history, or only the partitions for `days`, and return the full table."""
    history = StoredTable.under(spark, out_dir, VEHICLE_POSITIONS)
    history.recover()
    history.replace_partitions(
        positions.with_collected_date(
            positions.deduplicate_positions(history.read(days))
        )
    )
    return history.read()


def update_daily_service(
    history: DataFrame, out_dir: str, new_positions: DataFrame | None = None
) -> DataFrame:
    """Aggregate `history` by stop and day, and return the daily table.

    If `new_positions` is given, the update is incremental: only the affected date partitions are read and rewritten.
    """
    table = StoredTable.under(history.sparkSession, out_dir, DAILY_STOP_SERVICE)
    if new_positions is not None:
        history = positions.filter_by_dates(
            history,
            collect_distinct_dates(
                positions.with_collected_date(new_positions), "collected_date"
            ),
        )
    table.rebuild_partitions(service.daily_stop_service(history))
    return table.read()


def _estimate_rows_per_file(rows: DataFrame) -> float:
    """Estimate the mean rows per output file, assuming each task writes one file per date."""
    grouped = rows.select(
        F.spark_partition_id().alias("task"), "collected_date"
    ).groupBy("task", "collected_date")
    return grouped.count().agg(F.avg("count")).first()[0] or 0.0


def _set_aside(
    activities: DataFrame, quarantine: StoredTable, failures: StoredTable
) -> None:
    """Write rejected activities and failed polls, finding both and their dates in one pass over `activities`."""
    is_rejected = F.isnotnull("reason")
    is_failed = F.col("outcome").isin("failed", "malformed")
    invalid_df, days = materialize_with_metrics(
        activities.filter(is_rejected | is_failed).select(
            *(quarantine.spec.stored_columns | failures.spec.stored_columns)
        ),
        rejected=F.collect_set(F.when(is_rejected, F.col("collected_date"))),
        failed=F.collect_set(F.when(is_failed, F.col("collected_date"))),
    )
    run_concurrently(
        invalid_df.sparkSession,
        lambda: quarantine.append_missing(
            invalid_df.filter(is_rejected), days=days["rejected"]
        ),
        lambda: failures.append_missing(
            invalid_df.filter(is_failed), days=days["failed"]
        ),
    )


def _append_new_responses(
    valid_df: DataFrame, out_dir: str, days: Collection[date], time_filter: Column
) -> tuple[DataFrame, int]:
    """Append positions from responses that are not in the ingestion log, then add those responses to the log."""
    spark = valid_df.sparkSession
    history, ingest_log = (
        StoredTable.under(spark, out_dir, spec)
        for spec in (VEHICLE_POSITIONS, COLLECTED_RESPONSES)
    )
    new_df = positions.with_collected_date(valid_df)
    if ingest_log.exists():
        unprocessed_df = new_df.join(
            ingest_log.read(days).filter(time_filter),
            list(COLLECTED_RESPONSES.columns),
            "left_anti",
        )
        new_df, metrics = materialize_with_metrics(unprocessed_df, rows=F.count("*"))
        if not metrics["rows"]:
            history.recover()
            return VEHICLE_POSITIONS.conform(new_df), 0
    # A run that crashed before logging its responses may have already written rows, which must not be duplicated.
    appended_df, appended_count = history.append_missing(
        new_df, time_filter & positions.has_collector_id(), days
    )
    if appended_count or not new_df.isEmpty():
        ingest_log.append(COLLECTED_RESPONSES.conform(new_df).distinct())
    return appended_df, appended_count
