"""Load the append-only event table. Each row records its source delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import Period
from gatebook.functions.times import to_date
from gatebook.operators.keys import deduplicate_by_key, get_max_id
from gatebook.operators.sessions import SWIPE_COLUMNS
from gatebook.operators.validation import (
    validate_events,
    validate_visits,
    filter_invalid,
    filter_valid,
)
from gatebook.operators.visits import visit_events
from gatebook.plans.deliveries import (
    delivery_table_spec,
    resolve_delivery_name,
    quarantine,
    quarantine_table_spec,
)
from gatebook.session import run_together
from gatebook.sources import schemas
from gatebook.sources.inputs import read_input, read_input_with_origin
from gatebook.sources.swipes import SwipeStore
from gatebook.sources.warehouse import APPENDED_DELIVERIES, EVENTS, Warehouse

# Delivery name for swipes imported from an existing event table.
INITIAL_DELIVERY = "initial"
# Run that tracks which visit deliveries have been assigned event ids, with one step per delivery.
NUMBERED_DELIVERIES = "numbered_deliveries"
# Ids above this value are reserved for visits, so they never collide with future swipe ids.
MAX_SWIPE_ID = 2**63 - 2**56
QUARANTINED_EVENTS = quarantine_table_spec("events", schemas.BADGE_EVENTS)
QUARANTINED_VISITS = quarantine_table_spec("visits", schemas.VISITS)
NUMBERED_VISITS = delivery_table_spec("numbered_visit_events", schemas.BADGE_EVENTS)


def insert_events(warehouse: Warehouse, events: DataFrame, delivery: str) -> None:
    """Append the events whose ids are not in the table yet. Ids in ``events`` must be unique."""
    table = warehouse.table(EVENTS)
    store = SwipeStore(warehouse.folder)
    if table.is_new():
        store.append(events, delivery)
    else:
        agg_exprs = (
            F.min("event_id"),
            F.max("event_id"),
            F.collect_set(to_date("event_time")),
        )
        min_id, max_id, dates = events.agg(*agg_exprs).first()
        # Ids increase over time, so filtering on a recent range lets the scan skip older row groups.
        existing_events = table.read().filter(F.col("event_id").between(min_id, max_id))
        store.append(events, delivery, dates, existing_events)
    warehouse.note_finished(APPENDED_DELIVERIES, delivery)


def import_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Import swipes from an existing event table unchanged."""
    insert_events(warehouse, events, INITIAL_DELIVERY)


def bootstrap_events(warehouse: Warehouse, data_dir: str) -> None:
    """Import the historical swipes from ``data_dir``, unless they have already been imported.

    Later deliveries therefore do not copy the history again or need it in their data directory.
    """
    if not warehouse.has_finished(APPENDED_DELIVERIES, INITIAL_DELIVERY):
        import_events(warehouse, read_input(warehouse.spark, data_dir, "badge_events"))


def compact_events(warehouse: Warehouse, period: Period) -> None:
    """Compact the small files that frequent deliveries leave in the period's partitions."""
    warehouse.table(EVENTS).compact(period.dates())


def append_swipes(
    warehouse: Warehouse, swipes: DataFrame, delivery: str | None = None
) -> str:
    """Quarantine invalid swipes, append new ones and return the delivery name.

    Valid rows are deduplicated by event id, keeping the first ordered by time, badge and type.
    """
    delivery = resolve_delivery_name(swipes, delivery)
    validated_swipes = validate_events(swipes)
    deduplicated_swipes = deduplicate_by_key(
        filter_valid(validated_swipes),
        ["event_id"],
        ["event_time", "badge_id", "event_type"],
    )
    run_together(
        warehouse.spark,
        partial(
            quarantine,
            warehouse.table(QUARANTINED_EVENTS),
            filter_invalid(validated_swipes),
            delivery,
        ),
        partial(insert_events, warehouse, deduplicated_swipes, delivery),
    )
    return delivery


def append_visits(
    warehouse: Warehouse, visits: DataFrame, delivery: str | None = None
) -> str:
    """Append visits as IN and OUT events with new ids, and return the delivery name.

    Visits have no natural key, so events are assigned ids and staged once before being appended.
    A retry appends only the ids that are still missing. Incomplete visits are quarantined,
    though a visit with a badge and one timestamp still yields that one event.
    """
    delivery = resolve_delivery_name(visits.select(*schemas.VISITS.names), delivery)
    events = warehouse.table(EVENTS)
    staging_table = warehouse.table(NUMBERED_VISITS)

    def stage_events() -> None:
        quarantine(
            warehouse.table(QUARANTINED_VISITS),
            filter_invalid(validate_visits(visits)),
            delivery,
        )
        used_ids = (
            events.read()
            .select("event_id")
            .union(staging_table.read().select("event_id"))
        )
        max_id = get_max_id(
            used_ids.filter(F.col("event_id") > MAX_SWIPE_ID), "event_id"
        )
        staging_table.replace_partition(
            visit_events(visits, max(max_id, MAX_SWIPE_ID)), delivery
        )

    warehouse.once(NUMBERED_DELIVERIES, delivery, stage_events)
    insert_events(warehouse, staging_table.read([delivery]), delivery)
    return delivery


def event_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Validate the inbox and append its swipes to the event table, deduplicating by event id.

    Returns the whole table. ``is_new`` flags swipes that were not part of the initial import.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bootstrap_events(warehouse, data_dir)
    append_swipes(warehouse, read_input(spark, data_dir, "event_inbox"), delivery)
    is_new = (F.col("delivery") != INITIAL_DELIVERY).alias("is_new")
    return warehouse.table(EVENTS).read().select(*SWIPE_COLUMNS, is_new)


def visit_event_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Add the visits to the event table as IN and OUT swipes, and return those swipes."""
    warehouse = Warehouse(spark, warehouse_dir)
    bootstrap_events(warehouse, data_dir)
    delivery = append_visits(
        warehouse, read_input_with_origin(spark, data_dir, "visits"), delivery
    )
    visit_events = warehouse.table(EVENTS).read().filter(F.col("delivery") == delivery)
    return visit_events.select("badge_id", "event_time", "event_type", "event_id")
