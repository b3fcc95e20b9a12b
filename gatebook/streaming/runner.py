"""Shared Structured Streaming helpers.

Each ``maintain_*`` function takes a stream of swipes from any source and returns an unstarted
writer. Set a trigger and start it to run continuously, or pass it to ``run_available_now``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gatebook.sources.folders import Folder
from gatebook.sources.scratch import Scratch
from gatebook.sources.table import TableSpec
from gatebook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. On restart, Spark replays an interrupted batch with the same rows and ID."""

    rows: DataFrame
    number: int
    scratch: Scratch

    @property
    def delivery(self) -> str:
        """The delivery name under which the batch's rows are stored."""
        return f"batch-{self.number}"


def get_state_folder(warehouse: Warehouse, output_spec: TableSpec) -> Folder:
    """Return the checkpoint and state table folder of the stream that writes ``output_spec``."""
    return warehouse.folder / "streams" / output_spec.name


def for_each_batch(
    stream: DataFrame,
    state_folder: Folder,
    process_batch: Callable[[MicroBatch], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch. The callback must be idempotent."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(state_folder.spark) as scratch:
            process_batch(MicroBatch(batch_df, batch_id, scratch))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    return writer.option("checkpointLocation", (state_folder / "checkpoint").path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
