"""Streaming ingestion into the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatebook.operators.sessions import SWIPE_COLUMNS
from gatebook.plans.events import INITIAL_DELIVERY, append_swipes, bootstrap_events
from gatebook.sources.inputs import stream_input
from gatebook.sources.warehouse import EVENTS, Warehouse
from gatebook.streaming.runner import (
    MicroBatch,
    run_available_now,
    for_each_batch,
    get_state_folder,
)


def maintain_events(swipes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each micro-batch to the event table as one delivery.

    Swipes are deduplicated against the table, so no watermark limits how late a duplicate can arrive.
    """

    def process_batch(batch: MicroBatch) -> None:
        append_swipes(warehouse, batch.rows, batch.delivery)

    return for_each_batch(swipes, get_state_folder(warehouse, EVENTS), process_batch)


def stream_event_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the inbox into the event table, quarantine invalid swipes and return ingested ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    bootstrap_events(warehouse, data_dir)
    run_available_now(
        maintain_events(stream_input(spark, data_dir, "event_inbox"), warehouse)
    )
    return (
        warehouse.table(EVENTS)
        .read()
        .filter(F.col("delivery") != INITIAL_DELIVERY)
        .select(*SWIPE_COLUMNS)
    )
