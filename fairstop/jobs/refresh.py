"""Build all eight stored tables in a single resumable run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fairstop import schemas
from fairstop.analysis import timetable
from fairstop.jobs.monitoring import log_health_checks
from fairstop.jobs.positions import collect, import_history
from fairstop.session import run_concurrently
from fairstop.sources import files
from fairstop.sources.inputs import input_path
from fairstop.sources.scratch import scratch_scope
from fairstop.sources.tables import StoredTable
from fairstop.study import Study

logger = logging.getLogger(__name__)

# Tables depend only on tables from earlier waves, so those within a wave are written concurrently.
WAVES = (
    (schemas.ROUTES, schemas.STOP_ROUTES, schemas.CENSUS_TRACTS),
    (schemas.STOPS, schemas.TRACT_NTA, schemas.VEHICLE_POSITIONS),
    (schemas.PROXIMITY_SCORES, schemas.MONITORING_LOG),
)
TABLES = tuple(spec for wave in WAVES for spec in wave)

# DataFrame builders for the tables that are fully overwritten.
_OVERWRITE_BUILDERS: dict[str, Callable[[Study], DataFrame]] = {
    "routes": lambda study: timetable.build_route_table(
        study.read("gtfs_routes"), study.settings.routes
    ),
    "stop_routes": lambda study: study.stop_routes,
    "stops": lambda study: study.stops,
    "census_tracts": lambda study: study.tract_table,
    "tract_nta": lambda study: study.overlaps,
    "proximity_scores": lambda study: study.scores,
}


def refresh_tables(
    study: Study,
    out_dir: str,
    run_id: str,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Write the eight tables under `out_dir`, calling `on_written` with each table's name.

    Restarting with the same `run_id` skips the tables that run completed and reuses the stop-route links it
    wrote. Every step is also idempotent, so a run can be interrupted at any point, and a new `run_id` creates no
    duplicates. The tables are always built from the raw inputs, even if the study's settings point to stored
    tables.
    """
    study = study.from_inputs()

    def refresh_table(spec: schemas.TableSpec) -> None:
        marker_path = f"{out_dir}/_runs/{run_id}/{spec.name}"
        if files.exists(study.spark, marker_path):
            logger.info("Run %s has already written %s", run_id, spec.name)
            table = StoredTable.under(study.spark, out_dir, spec)
            if spec is schemas.STOP_ROUTES and table.exists():
                study.reuse("stop_routes", table.read())
            return
        _write_table(study, out_dir, spec)
        if on_written:
            on_written(spec.name)
        files.touch(study.spark, marker_path)

    with scratch_scope(study.spark):
        for wave in WAVES:
            run_concurrently(
                study.spark, *(partial(refresh_table, spec) for spec in wave)
            )


def count_table_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read back each of the eight tables and return its `row_count`."""
    counts = [
        StoredTable.under(spark, out_dir, spec)
        .read()
        .selectExpr(f"'{spec.name}'", "count(*)")
        for spec in TABLES
    ]
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def _write_table(study: Study, out_dir: str, spec: schemas.TableSpec) -> None:
    table = StoredTable.under(study.spark, out_dir, spec)
    if spec is schemas.VEHICLE_POSITIONS:
        import_history(
            study.spark, input_path(study.data_dir, "vehicle_positions"), out_dir
        )
        collect(study.read("vehicle_responses"), study.read("stored_routes"), out_dir)
    elif spec is schemas.MONITORING_LOG:
        log_health_checks(study.positions, study.read("stored_routes"), out_dir)
    else:
        table.replace(_OVERWRITE_BUILDERS[spec.name](study))
    # An empty append does not create a table, but downstream readers expect all eight to exist.
    if not table.exists():
        table.replace(table.read())
