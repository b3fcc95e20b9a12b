"""Streaming metrics independent of arrival order. No watermark is set, so late swipes are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatebook.functions.times import at_hour, to_date
from gatebook.operators.people import build_person_lookup, with_role
from gatebook.operators.sessions import IN, is_in, is_out, swipe_sort_key
from gatebook.sources.inputs import read_people, stream_input
from gatebook.sources.schemas import BOOLEAN, DATE, LONG, TEXT, TIME, schema
from gatebook.sources.table import TableSpec
from gatebook.sources.warehouse import Warehouse
from gatebook.streaming.runner import (
    MicroBatch,
    run_available_now,
    for_each_batch,
    get_state_folder,
)

BATCHES_PER_COMPACTION = 64

DAY_COUNTS = TableSpec(
    "live_events_per_day",
    schema(date_id=DATE, total_events=LONG, in_events=LONG, out_events=LONG),
    key=("date_id",),
)
PRESENCE = TableSpec(
    "live_presence_changes",
    schema(badge_id=TEXT, last_event_id=LONG, last_event_time=TIME, is_inside=BOOLEAN),
)
ARRIVALS = TableSpec(
    "live_department_arrivals",
    schema(
        hour_start=TIME,
        role=TEXT,
        department=TEXT,
        in_events=LONG,
        last_batch=LONG,
        month=DATE,
    ),
    key=("hour_start", "role", "department"),
    partition="month",
)


def maintain_daily_counts(swipes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count swipes per date in Spark's state store, which holds one row per date."""
    counts_df = swipes.groupBy(to_date("event_time").alias("date_id")).agg(
        F.count("*").alias("total_events"),
        F.count_if(is_in()).alias("in_events"),
        F.count_if(is_out()).alias("out_events"),
    )

    def write_batch(batch: MicroBatch) -> None:
        warehouse.table(DAY_COUNTS).replace_all(batch.rows)

    return for_each_batch(
        counts_df, get_state_folder(warehouse, DAY_COUNTS), write_batch, "complete"
    )


def read_current_presence(warehouse: Warehouse) -> DataFrame:
    """Return the latest presence record for each badge."""
    latest = F.max(F.struct("last_event_time", "last_event_id", "is_inside")).alias(
        "latest"
    )
    latest_df = warehouse.table(PRESENCE).read().groupBy("badge_id").agg(latest)
    return latest_df.select("badge_id", "latest.*").select(*PRESENCE.schema.names)


def maintain_presence(swipes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track each badge's latest IN or OUT in Spark's state store and append the updates.

    Each micro-batch writes one row per badge it contains. Periodic compaction drops superseded rows.
    """
    swipes_by_badge = swipes.filter(is_in() | is_out()).groupBy("badge_id")
    presence_df = swipes_by_badge.agg(F.max(swipe_sort_key()).alias("swipe")).select(
        "badge_id",
        F.col("swipe.event_id").alias("last_event_id"),
        F.col("swipe.event_time").alias("last_event_time"),
        (F.col("swipe.event_type") == IN).alias("is_inside"),
    )

    def write_batch(batch: MicroBatch) -> None:
        table = warehouse.table(PRESENCE)
        table.append(batch.rows.hint("rebalance"))
        if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
            table.replace_all(read_current_presence(warehouse))

    return for_each_batch(
        presence_df, get_state_folder(warehouse, PRESENCE), write_batch, "update"
    )


def _count_hourly_arrivals(swipes: DataFrame, people_df: DataFrame) -> DataFrame:
    """Count INs per hour, role and department. Pre-aggregating limits skew from shared badges."""
    hour_start = at_hour("event_time", F.hour("event_time")).alias("hour_start")
    badge_counts_df = swipes.filter(is_in()).groupBy("badge_id", hour_start).count()
    counts_df = (
        with_role(badge_counts_df, people_df)
        .groupBy(*ARRIVALS.key)
        .agg(F.sum("count").alias("added"))
    )
    return counts_df.withColumn("month", F.trunc(to_date("hour_start"), "month"))


def maintain_arrivals(
    swipes: DataFrame, people_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Add each micro-batch's arrivals to the stored counts, by role and department in ``people_df``.

    Each row stores the ID of the last batch applied, so a replayed batch is not double-counted.
    """

    def write_batch(batch: MicroBatch) -> None:
        table = warehouse.table(ARRIVALS)
        batch_counts_df = batch.scratch.save(
            _count_hourly_arrivals(batch.rows, people_df)
        )
        existing_df = table.read(table.partitions_of(batch_counts_df))
        totals_df = (
            batch_counts_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*ARRIVALS.key, "month")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("added", "in_events", "last_batch")
                )
            )
            .filter(
                F.col("added").isNotNull()
                & ~F.col("last_batch").eqNullSafe(batch.number)
            )
            .withColumn("in_events", F.zeroifnull("in_events") + F.col("added"))
            .withColumn("last_batch", F.lit(batch.number).cast("long"))
        )
        table.merge(totals_df)

    return for_each_batch(swipes, get_state_folder(warehouse, ARRIVALS), write_batch)


def stream_events_per_day(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the running counts of total, IN and OUT swipes per date, used to monitor the feed."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        maintain_daily_counts(stream_input(spark, data_dir, "badge_events"), warehouse)
    )
    return warehouse.table(DAY_COUNTS).read()


def stream_presence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each badge's current presence. A late-arriving swipe never overrides a newer one."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        maintain_presence(stream_input(spark, data_dir, "badge_events"), warehouse)
    )
    return read_current_presence(warehouse)


def stream_department_arrivals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the dashboard's counts of IN swipes per hour, role and department."""
    warehouse = Warehouse(spark, warehouse_dir)
    people_df = build_person_lookup(*read_people(spark, data_dir))
    run_available_now(
        maintain_arrivals(
            stream_input(spark, data_dir, "badge_events"), people_df, warehouse
        )
    )
    return warehouse.table(ARRIVALS).read().drop("last_batch", "month")
