"""Shared helpers for starting streaming queries and processing micro-batches exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.storage.table import Table
from touchline.storage.warehouse import Run, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a streaming job. A replay has the same batch ID, rows and run ID."""

    job: str
    number: int
    rows: DataFrame
    run: Run

    @property
    def receipt(self) -> dict[str, int]:
        """The batch ID marker to commit with any write that must be applied only once."""
        return {f"{self.job}_batch": self.number}

    def reached(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.manifest().notes.get(f"{self.job}_batch", -1) >= self.number


def start(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query. Without ``trigger_interval``, it processes all available input and stops."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            MicroBatch(
                job_name,
                batch_id,
                batch_df,
                warehouse.start_run(f"{job_name}-{batch_id}"),
            )
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=f"{warehouse.root}/meta/checkpoints/{job_name}"
    )
