"""Run collection health checks and table validation, and log the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.analysis.monitoring import (
    MAX_GAP_SLOTS,
    run_daily_checks,
    check_hourly_volume,
)
from fairstop.analysis.validation import check_table, collect_parent_keys
from fairstop.schemas import MONITORING_LOG, TableSpec
from fairstop.session import run_concurrently
from fairstop.sources.scratch import materialize, materialize_with_metrics
from fairstop.sources.tables import StoredTable

logger = logging.getLogger(__name__)


def log_health_checks(
    positions: DataFrame,
    routes: DataFrame,
    out_dir: str,
    days: Sequence[date] | None = None,
    max_gap_slots: int = MAX_GAP_SLOTS,
) -> DataFrame:
    """Run health checks for `days` (default: all days), append the results to the monitoring log and return them.

    Failed checks are recorded, not raised. Existing log rows are preserved and already logged results are skipped.
    """
    checks, metrics = materialize_with_metrics(
        run_daily_checks(positions, routes, days, max_gap_slots),
        run=F.count("*"),
        failed=F.expr("count_if(result = 'fail')"),
    )
    StoredTable.under(positions.sparkSession, out_dir, MONITORING_LOG).append_missing(
        checks
    )
    logger.info("%d of %d health checks failed", metrics["failed"], metrics["run"])
    return checks


def log_table_checks(
    spark: SparkSession, store: str, specs: Sequence[TableSpec], checked_at: datetime
) -> DataFrame:
    """Validate the tables in `store` against `specs`, append the results to its monitoring log and return them.

    Failed checks are recorded, not raised. A missing table is reported as missing all of its columns.
    """
    tables = {
        spec.name: StoredTable.under(spark, store, spec).read_as_written()
        for spec in specs
    }
    validate = partial(
        check_table, tables=tables, parents=collect_parent_keys(specs, tables)
    )
    violation_counts = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(validate, spec) for spec in specs)),
    )
    detail = F.format_string(
        "Table %s, rule %s: %s violations", "table_name", "rule_name", "violations"
    )
    checks = materialize(
        violation_counts.select(
            "table_name",
            "rule_name",
            "violations",
            F.lit(checked_at).alias("checked_at"),
            F.lit("schema_violation").alias("check_type"),
            "result",
            detail.alias("detail"),
        )
    )
    StoredTable.under(spark, store, MONITORING_LOG).append_missing(checks)
    return checks


def log_volume_anomalies(
    forecast: DataFrame, out_dir: str, min_share: float, min_expected: float
) -> DataFrame:
    """Check the volume of each hour in `forecast`, append failures to the monitoring log and return all results."""
    checks = materialize(check_hourly_volume(forecast, min_share, min_expected))
    StoredTable.under(forecast.sparkSession, out_dir, MONITORING_LOG).append_missing(
        checks.filter("result = 'fail'")
    )
    return checks
