"""Streaming monitors for position collection: rolling volume, and gap alerts that late data can retract."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairstop.analysis.positions import active_routes
from fairstop.analysis.sightings import with_slot
from fairstop.functions.slot_sets import (
    merge_masks,
    count_slots_between,
    explode_contiguous_spans,
    with_slot_bit,
)
from fairstop.functions.slots import (
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    slot_date,
    slot_start,
    utc_date,
)
from fairstop.functions.values import pass_or_fail
from fairstop.operators.joins import lookup_join
from fairstop.schemas import TableSpec
from fairstop.sources.scratch import materialize, materialize_with_metrics
from fairstop.sources.tables import StoredTable
from fairstop.streaming.ledger import Ledger
from fairstop.streaming.runs import StreamRun

ALERT_SLOTS = 4
# Sentinel bound and partition date for the open-ended gaps before a route's first slot and after its last.
_UNBOUNDED_SLOT = 1 << 40
_OPEN_END_DATE = date(9999, 12, 31)


def _count_slots_per_period(masks: DataFrame) -> DataFrame:
    day_start_slot = f"bigint(unix_date(day)) * {SLOTS_PER_DAY}"
    period_ends = f"sequence({day_start_slot} + {SLOTS_PER_HOUR}, {day_start_slot} + {SLOTS_PER_DAY}, {SLOTS_PER_HOUR})"
    return (
        merge_masks(masks, "day", "route_id")
        .withColumn("stop", F.explode(F.expr(period_ends)))
        .groupBy("day", "route_id", slot_start(F.col("stop")).alias("period_end"))
        .agg(
            F.sum(count_slots_between(f"stop - {SLOTS_PER_DAY}", "stop")).alias(
                "found_slots"
            )
        )
        .filter("found_slots > 0")
        .withColumn("result", pass_or_fail(F.col("found_slots") == SLOTS_PER_DAY))
    )


# Each route has only two bitmasks per day, so this ledger is partitioned by day.
ROLLING_VOLUME = Ledger(
    "rolling_volume",
    facts={"route_id": "string", "half_day": "bigint", "bits": "bigint"},
    summary={
        "route_id": "string",
        "period_end": "timestamp",
        "found_slots": "bigint",
        "result": "string",
    },
    summarize=_count_slots_per_period,
    period="day",
    period_type="date",
)
# One row per route and gap, covering [`slot`, `next_slot`), partitioned by the date the gap ended.
GAP_ALERTS = TableSpec(
    "gap_alerts",
    {
        "route_id": "string",
        "gap_start": "timestamp",
        "missed_slots": "bigint",
        "ongoing": "boolean",
        "alert": "boolean",
        "slot": "bigint",
        "next_slot": "bigint",
    },
    partition="ended_on",
)


def start_rolling_volume(
    positions: DataFrame, out_dir: str, run: StreamRun
) -> StreamingQuery:
    """Start a stream that counts each route's collected slots over a 24-hour window sliding every hour.

    Windows are partitioned by the date of their last hour, so a slot affects both its own day and the next.
    """

    def record_batch(batch_df: DataFrame) -> None:
        ROLLING_VOLUME.record(
            _build_slot_masks(batch_df).withColumn(
                "day", F.expr("explode(array(day, day + 1))")
            ),
            out_dir,
        )

    return run.start(positions.select("route_id", "collected_at"), record_batch)


def read_rolling_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the collected slot count, checked against the expected 96, for every route and window with data."""
    return ROLLING_VOLUME.read(spark, out_dir)


def start_gap_alerts(
    positions: DataFrame,
    read_routes: Callable[[], DataFrame],
    out_dir: str,
    run: StreamRun,
    min_slots: int = ALERT_SLOTS,
) -> StreamingQuery:
    """Start a stream that maintains alerts for previously seen active routes with gaps of at least `min_slots`.

    Each route starts with one unbounded gap, and each batch subtracts its slots from the stored gaps, so late rows
    shorten, split or remove alerts. Gaps that ended before the batch's earliest day are neither read nor written.
    """

    def update_alerts(batch_df: DataFrame) -> None:
        table = StoredTable.under(batch_df.sparkSession, out_dir, GAP_ALERTS)
        table.recover()
        spans, metrics = materialize_with_metrics(
            explode_contiguous_spans(_build_slot_masks(batch_df)),
            first_day=F.min("day"),
        )
        if metrics["first_day"]:
            days = [
                day
                for day in table.partitions()
                if date.fromisoformat(day) >= metrics["first_day"]
            ]
            gaps = materialize(_split_gaps(table.read(days), spans, min_slots))
            table.replace_partitions(
                _gaps_to_alerts(gaps, read_routes(), min_slots), also=days
            )

    return run.start(positions.select("route_id", "collected_at"), update_alerts)


def read_gap_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current alerts. An `ongoing` alert extends to the latest slot in the stream."""
    alerts = StoredTable.under(spark, out_dir, GAP_ALERTS).read().filter("alert")
    return alerts.select("route_id", "gap_start", "missed_slots", "ongoing")


def _build_slot_masks(positions: DataFrame) -> DataFrame:
    return merge_masks(
        with_slot_bit(with_slot(positions)), utc_date().alias("day"), "route_id"
    )


def _split_gaps(stored_gaps: DataFrame, spans: DataFrame, min_slots: int) -> DataFrame:
    """Subtract the collected `spans` from `stored_gaps`. Gaps never grow, so those under `min_slots` are dropped."""
    new_routes = (
        spans.select("route_id").distinct().join(stored_gaps, "route_id", "left_anti")
    )
    intervals = (
        stored_gaps.selectExpr("route_id", "slot", "next_slot", "1 AS silent")
        .union(
            new_routes.selectExpr(
                "route_id", f"-{_UNBOUNDED_SLOT}", str(_UNBOUNDED_SLOT), "1"
            )
        )
        .union(spans.selectExpr("route_id", "first_slot", "last_slot + 1", "-1"))
    )
    endpoints = intervals.selectExpr(
        "route_id", "stack(2, slot, silent, next_slot, -silent) AS (slot, change)"
    )
    deltas = (
        endpoints.groupBy("route_id", "slot")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    route_window = Window.partitionBy("route_id").orderBy("slot")
    running_totals = deltas.withColumns(
        {
            "silent": F.sum("change").over(route_window),
            "next_slot": F.lead("slot").over(route_window),
        }
    )
    return running_totals.filter(
        f"silent = 1 AND next_slot - slot >= {min_slots}"
    ).select("route_id", "slot", "next_slot")


def _gaps_to_alerts(gaps: DataFrame, routes: DataFrame, min_slots: int) -> DataFrame:
    is_ongoing = F.col("next_slot") == _UNBOUNDED_SLOT
    has_start = F.col("slot") > -_UNBOUNDED_SLOT
    missed_slots = F.least("next_slot", gaps.agg(F.max("slot")).scalar()) - F.col(
        "slot"
    )
    with_active_flag = lookup_join(
        gaps, active_routes(routes).withColumn("active", F.lit(True)), "route_id"
    )
    return with_active_flag.withColumns(
        {
            "gap_start": F.when(has_start, slot_start(F.col("slot"))),
            "missed_slots": F.when(has_start, missed_slots),
            "ongoing": is_ongoing,
            "alert": has_start & F.isnotnull("active") & (missed_slots >= min_slots),
            "ended_on": F.when(
                has_start & ~is_ongoing, slot_date(F.col("next_slot"))
            ).otherwise(_OPEN_END_DATE),
        }
    )
