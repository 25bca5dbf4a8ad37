"""Streaming jobs that maintain the position history and each bus's last known position."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairstop.functions.geometry import has_gps_fix
from fairstop.jobs.positions import collect
from fairstop.schemas import VEHICLE_POSITIONS, TableSpec
from fairstop.sources.tables import StoredTable
from fairstop.streaming.runs import StreamRun

LATEST_POSITIONS = TableSpec(
    "latest_positions", {"vehicle_id": "string", **VEHICLE_POSITIONS.columns}
)


def start_collection(
    responses: DataFrame,
    read_routes: Callable[[], DataFrame],
    out_dir: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append positions to the history as responses arrive. Active routes are reloaded for every micro-batch."""
    return run.start(
        responses, lambda batch_df: collect(batch_df, read_routes(), out_dir)
    )


def start_latest_positions(
    positions: DataFrame, out_dir: str, run: StreamRun
) -> StreamingQuery:
    """Upsert each bus's latest position with a GPS fix. A late or replayed row never overwrites a newer one."""
    columns = list(LATEST_POSITIONS.columns)

    def upsert(batch_df: DataFrame) -> None:
        table = StoredTable.under(batch_df.sparkSession, out_dir, LATEST_POSITIONS)
        table.recover()
        latest_row = F.max_by(
            F.struct(*columns), F.struct("collected_at", "position_id")
        )
        table.replace(
            batch_df.union(table.read())
            .groupBy("vehicle_id")
            .agg(latest_row.alias("row"))
            .select("row.*")
        )

    return run.start(
        positions.filter(F.col("vehicle_id").isNotNull() & has_gps_fix()).select(
            columns
        ),
        upsert,
    )


def read_latest_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the last known position of every bus."""
    return StoredTable.under(spark, out_dir, LATEST_POSITIONS).read()
