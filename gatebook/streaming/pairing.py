"""Live tables built incrementally from paired swipes. Each always matches a full rebuild."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatebook.functions.times import to_date, day_end
from gatebook.operators.facts import daily_fact
from gatebook.operators.sessions import (
    build_complete_sessions,
    next_is_out,
    session_hours,
)
from gatebook.sources.inputs import stream_input
from gatebook.sources.schemas import DATE, DOUBLE, LONG, TEXT, TIME, schema
from gatebook.sources.table import TableSpec
from gatebook.sources.warehouse import DAILY_FACT, Warehouse
from gatebook.streaming.history import SwipeHistory
from gatebook.streaming.runner import (
    MicroBatch,
    run_available_now,
    for_each_batch,
    get_state_folder,
)

LIVE_SESSIONS = TableSpec(
    "live_sessions",
    schema(
        in_event_id=LONG,
        out_event_id=LONG,
        badge_id=TEXT,
        in_time=TIME,
        out_time=TIME,
        session_hours=DOUBLE,
        end_date=DATE,
    ),
    key=("in_event_id",),
    partition="end_date",
)
LIVE_FACT = TableSpec(
    "live_attendance_daily", DAILY_FACT.schema, DAILY_FACT.key, "date_id"
)
LIVE_ALERTS = TableSpec(
    "live_missing_out_alerts",
    schema(
        in_event_id=LONG,
        badge_id=TEXT,
        in_time=TIME,
        deadline=TIME,
        reason=TEXT,
        end_date=DATE,
        end_month=DATE,
    ),
    key=("in_event_id",),
    partition="end_month",
)


def _sessions(ins: DataFrame) -> DataFrame:
    end_date = to_date("out_time").alias("end_date")
    return build_complete_sessions(ins).select("*", session_hours(), end_date)


def _build_alerts(ins: DataFrame, today: date) -> DataFrame:
    reason = F.when(F.isnull("next_event_time"), "no_later_swipe").otherwise(
        "next_not_out"
    )
    return ins.filter(~next_is_out() & (to_date("event_time") < today)).select(
        F.col("event_id").alias("in_event_id"),
        "badge_id",
        F.col("event_time").alias("in_time"),
        day_end("event_time").alias("deadline"),
        reason.alias("reason"),
        "end_date",
        "end_month",
    )


def maintain_sessions(swipes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert complete sessions and delete those invalidated by a late-arriving swipe."""
    state_folder = get_state_folder(warehouse, LIVE_SESSIONS)

    def process_batch(batch: MicroBatch) -> None:
        history = SwipeHistory(state_folder, batch)
        history.add()
        history.update(
            warehouse.table(LIVE_SESSIONS), history.reach(), _sessions, "end_date"
        )

    return for_each_batch(swipes, state_folder, process_batch)


def maintain_daily_fact(swipes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the daily fact table, rewriting the date partitions that each batch changes."""
    state_folder = get_state_folder(warehouse, LIVE_FACT)

    def process_batch(batch: MicroBatch) -> None:
        history = SwipeHistory(state_folder, batch)
        history.add()
        affected_range = history.reach_of_sessions()
        history.update(
            warehouse.table(LIVE_FACT), affected_range, daily_fact, "date_id"
        )

    return for_each_batch(swipes, state_folder, process_batch)


def maintain_missing_out_alerts(
    swipes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain an alert for each IN that has no matching OUT and precedes the latest event date."""
    state_folder = get_state_folder(warehouse, LIVE_ALERTS)

    def process_batch(batch: MicroBatch) -> None:
        history = SwipeHistory(state_folder, batch)
        history.add()
        # When a day ends, its open INs become overdue even if their badges never swipe again.
        affected_range = history.reach(history.day_just_ended())
        build_alerts = partial(_build_alerts, today=history.today())
        history.update(
            warehouse.table(LIVE_ALERTS), affected_range, build_alerts, "end_date"
        )

    return for_each_batch(swipes, state_folder, process_batch)


def stream_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the live table of complete sessions with newly arrived swipes."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        maintain_sessions(stream_input(spark, data_dir, "badge_events"), warehouse)
    )
    return warehouse.table(LIVE_SESSIONS).read().drop("end_date")


def stream_daily_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the live daily fact table with newly arrived swipes, correcting earlier dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        maintain_daily_fact(stream_input(spark, data_dir, "badge_events"), warehouse)
    )
    return warehouse.table(LIVE_FACT).read()


def stream_missing_out_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the alerts for INs left open past midnight, clearing those whose OUT has arrived."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        maintain_missing_out_alerts(
            stream_input(spark, data_dir, "badge_events"), warehouse
        )
    )
    return warehouse.table(LIVE_ALERTS).read().drop("end_date", "end_month")
