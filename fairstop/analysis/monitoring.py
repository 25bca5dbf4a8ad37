"""Data collection health checks that verify every active route is polled in every slot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstop.analysis.positions import (
    active_routes,
    filter_active_routes,
    filter_by_dates,
)
from fairstop.analysis.service import is_within_max_pause
from fairstop.analysis.sightings import with_slot
from fairstop.analysis.validation import VALUE_RULES
from fairstop.functions.geometry import has_gps_fix
from fairstop.functions.slot_sets import (
    SLOTS_PER_MASK,
    merge_masks,
    explode_contiguous_spans,
    with_slot_bit,
)
from fairstop.functions.slots import (
    SLOT_SECONDS,
    SLOTS_PER_DAY,
    slot_hour,
    to_slot,
    slot_start,
)
from fairstop.functions.values import pass_or_fail
from fairstop.operators.sequences import PartitionedSequences
from fairstop.sources.scratch import materialize
from fairstop.sources.siri import parse_responses

MAX_GAP_SLOTS = 2
LATE_AFTER_MINUTES = 30
FROZEN_AFTER_MINUTES = 60


def check_row_count(
    positions: DataFrame, routes: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Check that each active route has all 96 slots in the 24 hours before `as_of` (default: end of the latest slot)."""
    as_of = as_of or _get_latest_slot_end(positions)
    recent_positions = with_slot(
        _filter_last_24_hours(positions, as_of) if as_of else positions
    )
    route_counts = recent_positions.groupBy("route_id").agg(
        F.count_distinct("slot").alias("found_slots"), F.count("*").alias("found_rows")
    )
    return (
        active_routes(routes)
        .join(route_counts, "route_id", "left")
        .fillna(0)
        .select(
            "route_id",
            F.lit(as_of).cast("timestamp").alias("checked_at"),
            F.lit("row_count").alias("check_type"),
            pass_or_fail(F.col("found_slots") >= SLOTS_PER_DAY).alias("result"),
            _format_volume_detail("found_slots").alias("detail"),
            "found_slots",
            "found_rows",
        )
    )


def check_gaps(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Find every run of empty slots, per active route and across all routes (null `route_id`)."""
    route_masks = merge_masks(with_slot_bit(with_slot(positions)), "route_id")
    spans = materialize(
        explode_contiguous_spans(
            merge_masks(_add_overall_scope(route_masks), "route_id")
        )
    )
    # Add a sentinel slot just outside each end of the period so leading and trailing gaps are detected too.
    sentinel_slots = spans.selectExpr(
        "array(min(first_slot) - 1, max(last_slot) + 1)"
    ).scalar()
    sentinels = (
        _get_check_scopes(routes)
        .withColumn("outside", sentinel_slots)
        .selectExpr("route_id", "explode(outside) AS slot")
    )
    in_scope_spans = filter_active_routes(spans, routes).union(
        spans.filter("route_id IS NULL")
    )
    gaps = find_gaps_after_spans(
        in_scope_spans.union(sentinels.select("route_id", "slot", "slot"))
    )
    return gaps.filter("next_slot > slot").select(
        "route_id",
        slot_start(F.col("slot")).alias("gap_start"),
        slot_start(F.col("next_slot")).alias("gap_end"),
        F.expr("next_slot - slot AS missed_slots"),
    )


def find_gaps_after_spans(spans: DataFrame) -> DataFrame:
    """Return the `slot` after each of a route's collected spans, and the `next_slot` with data, if any.

    A route has at most 48 spans per day, so its window partition stays small.
    """
    next_span_start = F.lead("first_slot").over(
        Window.partitionBy("route_id").orderBy("first_slot")
    )
    return spans.select(
        "route_id", F.expr("last_slot + 1 AS slot"), next_span_start.alias("next_slot")
    )


def run_daily_checks(
    positions: DataFrame,
    routes: DataFrame,
    days: Sequence[date] | None = None,
    max_gap_slots: int = MAX_GAP_SLOTS,
) -> DataFrame:
    """Return monitoring log rows for `days`, or by default for every UTC day the history spans.

    Each active route gets a volume check and a gap check per day. The dataset as a whole (null `route_id`) gets
    a gap check and a range check. The `found` column holds each check's observed value.
    """
    if days is not None:
        positions = filter_by_dates(positions, days)
    out_of_range = F.expr(
        f"{VALUE_RULES['coordinate_range']} OR {VALUE_RULES['bearing_range']}"
    )
    half_day_stats = (
        with_slot_bit(with_slot(positions))
        .groupBy("route_id", "half_day")
        .agg(F.bit_or("bits").alias("bits"), F.count_if(out_of_range).alias("bad"))
    )
    observed = materialize(
        _add_overall_scope(half_day_stats)
        .groupBy("route_id", F.expr("floor(half_day / 2) AS day"))
        .agg(
            F.expr("bit_or(if(half_day % 2 = 0, bits, 0)) AS early"),
            F.expr("bit_or(if(half_day % 2 = 0, 0, bits)) AS late"),
            F.sum("bad").alias("bad"),
        )
    )
    if days is None:
        epoch_days = observed.selectExpr("sequence(min(day), max(day))").scalar()
    else:
        epoch_days = F.lit(
            sorted({(day - date(1970, 1, 1)).days for day in days})
        ).cast("array<bigint>")
    expected = (
        _get_check_scopes(routes)
        .withColumn("days", epoch_days)
        .selectExpr("route_id AS scope", "explode(days) AS due")
    )
    daily_stats = expected.join(
        observed, F.expr("scope <=> route_id AND due = day"), "left"
    )
    return _build_log_rows(
        daily_stats.selectExpr(
            "scope AS route_id", "due", "early", "late", "bad"
        ).fillna(0),
        max_gap_slots,
    )


def sweep_health(
    responses: DataFrame, routes: DataFrame, late_minutes: int = LATE_AFTER_MINUTES
) -> DataFrame:
    """Compute per-slot counts of answered, failed and missed active routes, late responses and polling duration."""
    is_late = F.expr(
        f"unix_micros(landed_at) - unix_micros(collected_at) > {late_minutes * 60_000_000}"
    )
    route_stats = (
        with_slot(parse_responses(filter_active_routes(responses, routes)))
        .groupBy("slot", "route_id")
        .agg(
            F.expr("bool_or(outcome IN ('ok', 'empty')) AS answered"),
            F.count_if(is_late).alias("late"),
            F.min("collected_at").alias("first_at"),
            F.max("collected_at").alias("last_at"),
        )
    )
    slot_stats = route_stats.groupBy("slot").agg(
        F.count_if("answered").alias("routes_answered"),
        F.expr("count_if(NOT answered) AS routes_failed"),
        F.sum("late").alias("late_responses"),
        F.expr(
            "(unix_micros(max(last_at)) - unix_micros(min(first_at))) / 1e6 AS sweep_seconds"
        ),
    )
    active_route_count = active_routes(routes).agg(F.count("*")).scalar()
    return slot_stats.select(
        slot_start(F.col("slot")).alias("slot_start"),
        "routes_answered",
        "routes_failed",
        (active_route_count - F.expr("routes_answered + routes_failed")).alias(
            "routes_missed"
        ),
        "late_responses",
        "sweep_seconds",
    )


def frozen_buses(
    positions: DataFrame, min_minutes: int = FROZEN_AFTER_MINUTES
) -> DataFrame:
    """Find periods of at least `min_minutes` in which a vehicle keeps reporting identical coordinates.

    Even a parked bus shows GPS jitter, so these indicate stuck receivers, whose sightings overstate a stop's service.
    """

    def is_frozen(previous: Column, current: Column) -> Column:
        same_location = (previous["latitude"] == current["latitude"]) & (
            previous["longitude"] == current["longitude"]
        )
        return same_location & is_within_max_pause(previous, current)

    gps_fixes = with_slot(
        positions.filter(F.col("vehicle_id").isNotNull() & has_gps_fix())
    )
    fields = [
        "collected_at",
        "position_id",
        "slot",
        "route_id",
        "latitude",
        "longitude",
    ]
    frozen_runs = PartitionedSequences.of(
        gps_fixes, ["vehicle_id"], fields, slot_hour(F.col("slot"))
    ).runs(is_frozen)
    duration_micros = F.expr(
        "unix_micros(last.collected_at) - unix_micros(first.collected_at)"
    )
    return frozen_runs.filter(duration_micros >= min_minutes * 60_000_000).selectExpr(
        "vehicle_id",
        "first.collected_at AS started_at",
        "last.collected_at AS ended_at",
        "first.route_id",
        "first.latitude",
        "first.longitude",
        "size AS position_count",
    )


def check_hourly_volume(
    forecast: DataFrame, min_share: float, min_expected: float
) -> DataFrame:
    """Return monitoring log rows for `forecast`, failing hours with less than `min_share` of their expected sightings.

    Hours with fewer than `min_expected` expected sightings always pass, as the volume is too low to evaluate.
    """
    is_low_volume = (F.col("actual") < min_share * F.col("expected")) & (
        F.col("expected") >= min_expected
    )
    return forecast.select(
        "*",
        F.timestamp_seconds(F.unix_seconds("hour_start") + 3600).alias("checked_at"),
        F.lit("row_count").alias("check_type"),
        pass_or_fail(~is_low_volume).alias("result"),
        F.format_string(
            "Expected about %.1f sightings in the hour, found %s", "expected", "actual"
        ).alias("detail"),
    )


def _get_latest_slot_end(positions: DataFrame) -> datetime | None:
    latest_slot = positions.agg(to_slot(F.max("collected_at"))).first()[0]
    return (
        None
        if latest_slot is None
        else datetime.fromtimestamp((latest_slot + 1) * SLOT_SECONDS, UTC)
    )


def _filter_last_24_hours(positions: DataFrame, end: datetime) -> DataFrame:
    end = end.astimezone(UTC)
    start = end - timedelta(hours=24)
    collected_at = F.col("collected_at")
    return filter_by_dates(positions, [start.date(), end.date()]).filter(
        (collected_at >= start) & (collected_at < end)
    )


def _build_log_rows(daily_stats: DataFrame, max_gap_slots: int) -> DataFrame:
    """Build check results from each scope's daily `early` and `late` slot bitmasks and `bad` row count."""

    def build_check(
        check_type: str, metric_col: str, passed: Column, detail: Column
    ) -> Column:
        return F.struct(
            F.lit(check_type).alias("check_type"),
            "route_id",
            pass_or_fail(passed).alias("result"),
            detail.alias("detail"),
            F.col(metric_col).alias("found"),
        )

    # With the day's slots as a 96-digit bit string, the longest gap is the longest run of zeros.
    bit_string_sql = f"lpad(bin(late), {SLOTS_PER_MASK}, '0') || lpad(bin(early), {SLOTS_PER_MASK}, '0')"
    metrics = daily_stats.selectExpr(
        "*",
        "bigint(bit_count(early) + bit_count(late)) AS filled",
        f"bigint(length(array_max(split({bit_string_sql}, '1+')))) AS gap",
    )
    volume_check = build_check(
        "row_count",
        "filled",
        F.col("filled") >= SLOTS_PER_DAY,
        _format_volume_detail("filled"),
    )
    gap_detail = F.format_string(
        f"Expected at most {max_gap_slots} missed slots in a row, found %s", "gap"
    )
    gap_check = build_check(
        "gap_detection", "gap", F.col("gap") <= max_gap_slots, gap_detail
    )
    range_detail = F.format_string(
        "Expected no rows with values out of range, found %s", "bad"
    )
    range_check = build_check(
        "schema_violation", "bad", F.col("bad") == 0, range_detail
    )
    return metrics.select(
        slot_start((F.col("due") + 1) * SLOTS_PER_DAY).alias("checked_at"),
        F.inline(
            F.array(
                F.when(F.isnull("route_id"), range_check).otherwise(volume_check),
                gap_check,
            )
        ),
    )


def _format_volume_detail(count_col: str) -> Column:
    return F.format_string(
        f"Expected {SLOTS_PER_DAY} rows in last 24h, found %s", count_col
    )


def _add_overall_scope(df: DataFrame) -> DataFrame:
    """Duplicate each row with a null `route_id`, which represents the whole dataset."""
    return df.withColumn(
        "route_id", F.expr("explode(array_distinct(array(route_id, NULL)))")
    )


def _get_check_scopes(routes: DataFrame) -> DataFrame:
    return active_routes(routes).union(routes.sparkSession.sql("SELECT string(NULL)"))
