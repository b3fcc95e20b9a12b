"""Keep the daily fact in sync with the event table: one full load, then incremental repairs.

The warehouse tracks which deliveries the fact table includes. A repair processes all others,
whichever job or stream appended them, and recomputes each date using the rule that loaded it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import Period
from gatebook.operators.calendars import get_warehouse_period
from gatebook.operators.facts import (
    AttendanceRule,
    build_fact_from_subtotals,
    is_no_attendance_row,
    build_no_attendance_rows,
)
from gatebook.operators.repair import (
    BADGE_DAY_KEY,
    find_affected_days,
    diff_by_key,
    get_stale_days,
    split_upserts_and_deletes,
)
from gatebook.operators.sieve import sieve
from gatebook.operators.swiped_days import get_swipe_dates_per_badge
from gatebook.plans.daily_fact import (
    Backfill,
    get_dimension_dates,
    compute_subtotals_by_rule,
)
from gatebook.plans.events import append_swipes, append_visits, bootstrap_events
from gatebook.session import run_together
from gatebook.sources.fact_record import FactRecord
from gatebook.sources.inputs import read_input, read_input_with_origin
from gatebook.sources.schemas import DATE, DOUBLE, LONG, TEXT, schema
from gatebook.sources.scratch import Scratch
from gatebook.sources.swipes import SwipeStore
from gatebook.sources.table import TableSpec
from gatebook.sources.warehouse import (
    APPENDED_DELIVERIES,
    DAILY_FACT,
    EVENTS,
    Warehouse,
)

FACT_CHANGES = TableSpec(
    "fact_changes",
    schema(
        badge_id=TEXT,
        date_id=DATE,
        change=TEXT,
        old_hours=DOUBLE,
        old_sessions=LONG,
        new_hours=DOUBLE,
        new_sessions=LONG,
        delivery=TEXT,
    ),
    key=("delivery", "badge_id", "date_id"),
    partition="delivery",
)


def fill_daily_fact(
    warehouse: Warehouse,
    first: date | None = None,
    run_id: str | None = None,
    load: Callable[[Backfill, date | None], None] = Backfill.by_own_rules,
) -> None:
    """Build the fact table from all swipes in the warehouse, for dates from ``first`` onward."""
    fact_record = FactRecord(warehouse)
    events = warehouse.table(EVENTS).read()
    deliveries = warehouse.finished_steps(APPENDED_DELIVERIES)
    # A new delivery invalidates previously completed steps, so add the delivery count to the run id.
    backfill = Backfill(warehouse, events, run_id and f"{run_id}.{len(deliveries)}")
    update_index = SwipeStore(warehouse.folder).update_index
    run_together(warehouse.spark, partial(load, backfill, first), update_index)
    fact_record.note_start(first or date.min)
    fact_record.note_counted(deliveries)


def _get_measure_changes(changes: DataFrame) -> DataFrame:
    """Return changes in hours or sessions, excluding rows where only the timestamps changed."""
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return changes.select(
        "badge_id",
        "date_id",
        change_type.alias("change"),
        F.col("old.total_hours").alias("old_hours"),
        F.col("old.total_sessions").alias("old_sessions"),
        F.col("new.total_hours").alias("new_hours"),
        F.col("new.total_sessions").alias("new_sessions"),
    ).filter("NOT (old_hours <=> new_hours AND old_sessions <=> new_sessions)")


def _dates_of(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("date_id").distinct().collect()]


def _compute_fact_changes(
    warehouse: Warehouse, deliveries: set[str], scratch: Scratch
) -> DataFrame:
    """Recompute the badge days affected by the deliveries and diff them against the fact table."""
    store = SwipeStore(warehouse.folder)
    fact_table = warehouse.table(DAILY_FACT)
    store.update_index()
    new_days = store.delivered(deliveries).select(
        "badge_id", F.col("event_date").alias("date_id")
    )
    affected_days = scratch.save(
        find_affected_days(get_swipe_dates_per_badge(store.index(), new_days), new_days)
    )
    stale_days = get_stale_days(affected_days)
    dates_by_rule = FactRecord(warehouse).by_rule(_dates_of(stale_days))
    rules_by_date = {
        day: rule for rule, dates in dates_by_rule.items() for day in dates
    }
    # Reading extra badge days is harmless: they fall beyond the neighbours of every stale day.
    swipes = scratch.save(store.covering(affected_days), compact=True)
    new_fact = build_fact_from_subtotals(
        compute_subtotals_by_rule(warehouse, swipes, rules_by_date)
    )
    old_fact, _ = sieve(
        fact_table.read(rules_by_date).filter(~is_no_attendance_row()),
        stale_days,
        BADGE_DAY_KEY,
    )
    old_fact, new_fact = (
        df.join(stale_days, BADGE_DAY_KEY, "left_semi") for df in (old_fact, new_fact)
    )
    return scratch.save(diff_by_key(old_fact, new_fact, BADGE_DAY_KEY), compact=True)


def _apply_fact_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge the changes into the fact table, adding or deleting no-attendance rows for weekly dates."""
    fact_table, (upserts, deletes) = warehouse.table(
        DAILY_FACT
    ), split_upserts_and_deletes(changes)
    dates_by_rule = FactRecord(warehouse).by_rule(_dates_of(changes))
    weekly_dates = [
        day
        for rule, dates in dates_by_rule.items()
        if rule is not AttendanceRule.DAILY
        for day in dates
    ]
    if weekly_dates:
        existing_rows = fact_table.read(weekly_dates)
        attendance_rows = existing_rows.filter(~is_no_attendance_row()).unionByName(
            upserts
        )
        remaining_dates = attendance_rows.select("date_id").exceptAll(
            deletes.select("date_id")
        )
        empty_dates = set(weekly_dates) - set(_dates_of(remaining_dates))
        dim_dates = get_dimension_dates(warehouse, Period.spanning(weekly_dates))
        no_attendance_rows = build_no_attendance_rows(
            dim_dates.filter(F.col("date_id").isin(empty_dates))
        )
        upserts = upserts.unionByName(no_attendance_rows)
        deletes = deletes.unionByName(existing_rows.filter(is_no_attendance_row()))
    fact_table.merge(upserts, deletes)


def repair_daily_fact(warehouse: Warehouse, delivery: str) -> DataFrame:
    """Incrementally update the fact table after ``delivery`` and return the changed measures.

    Only the badge days around new swipes are read and paired again, and only changed partitions
    are rewritten. Changes are logged before they are applied, so a retry returns the same
    result.
    """
    fact_record = FactRecord(warehouse)
    change_log = warehouse.table(FACT_CHANGES)
    pending_deliveries = fact_record.uncounted() | {delivery}
    with Scratch(warehouse.spark) as scratch:
        changes = _compute_fact_changes(warehouse, pending_deliveries, scratch)
        measure_changes = _get_measure_changes(changes).withColumn(
            "delivery", F.lit(delivery)
        )
        change_log.insert_absent(measure_changes, among=change_log.read([delivery]))
        _apply_fact_changes(warehouse, changes)
    fact_record.note_counted(pending_deliveries)
    return change_log.read([delivery]).drop("delivery")


def late_event_repair(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Append the inbox, repair the daily fact and return the rows added, changed or removed.

    The first run in a warehouse starts by importing the existing swipes and building the fact table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bootstrap_events(warehouse, data_dir)
    if not FactRecord(warehouse).is_filled():
        fill_daily_fact(warehouse)
    delivery = append_swipes(
        warehouse, read_input(spark, data_dir, "event_inbox"), delivery
    )
    return repair_daily_fact(warehouse, delivery)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    weekly_first: date = date(2026, 1, 4),
    weekly_last: date = date(2026, 5, 23),
) -> DataFrame:
    """Ingest the inbox and visits, update each date using its own rule, and return the fact table.

    The first run in a warehouse starts by importing the existing swipes and building the fact table,
    using the weekly rule from ``weekly_first`` through ``weekly_last`` and the daily rule otherwise.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bootstrap_events(warehouse, data_dir)
    if not FactRecord(warehouse).is_filled():
        load = partial(
            Backfill.by_own_rules, weekly=set(Period(weekly_first, weekly_last).dates())
        )
        fill_daily_fact(warehouse, get_warehouse_period(spark).first, load=load)
    swipe_delivery = append_swipes(
        warehouse, read_input(spark, data_dir, "event_inbox")
    )
    visit_delivery = append_visits(
        warehouse, read_input_with_origin(spark, data_dir, "visits")
    )
    repair_daily_fact(
        warehouse,
        (
            swipe_delivery
            if swipe_delivery in FactRecord(warehouse).uncounted()
            else visit_delivery
        ),
    )
    fact = warehouse.table(DAILY_FACT).read()
    return fact.select("badge_id", "date_id", "total_hours", "total_sessions")
