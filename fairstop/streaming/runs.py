"""Checkpoint and trigger configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fairstop.functions.slots import SLOT_MINUTES
from fairstop.sources.scratch import scratch_scope

SLOT_TRIGGER_INTERVAL = f"{SLOT_MINUTES} minutes"


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming query.

    If `every` is unset, the query processes all available data and stops. `after_batch` is called with the
    batch ID after the tables are written and before Spark commits the batch.
    """

    checkpoint: str
    every: str | None = None
    after_batch: Callable[[int], None] | None = None

    def start(
        self, stream: DataFrame, write_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start `stream`, passing each micro-batch to `write_batch`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_df)
            if self.after_batch:
                self.after_batch(batch_id)

        return self.start_writer(stream.writeStream.foreachBatch(process_batch))

    def start_writer(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a `writer` whose sink is already configured."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
