"""Multi-stage load jobs. Each stage starts only after the previous one has committed.

Every stage is safe to rerun. Restarting a job with the same ``run_id`` skips completed stages.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.times import micros_to_hours, hours_to_micros, sum_micros
from gatebook.operators.calendars import get_warehouse_period
from gatebook.operators.facts import span_micros
from gatebook.operators.keys import validate_ids
from gatebook.operators.ranking import DEFAULT_TOP_N, sum_by_badge, rank_people
from gatebook.operators.trends import MONTH_KEY
from gatebook.plans.analysis_facts import rebuild_monthly_fact, rebuild_span_fact
from gatebook.plans.daily_fact import Backfill
from gatebook.plans.dimensions import store_calendar, store_dates, store_people
from gatebook.plans.events import append_visits, import_events
from gatebook.plans.repair import fill_daily_fact, repair_daily_fact
from gatebook.session import run_together
from gatebook.sources.fact_record import FactRecord
from gatebook.sources.inputs import read_input, read_input_with_origin, read_people
from gatebook.sources.warehouse import (
    DAILY_FACT,
    DIM_CALENDAR,
    MONTHLY_FACT,
    SPAN_FACT,
    STUDENTS,
    Warehouse,
)


def build_warehouse(
    warehouse: Warehouse, data_dir: str, run_id: str | None = None
) -> None:
    """Load the dimensions, swipe events and daily fact from ``data_dir``."""
    spark = warehouse.spark
    events = read_input(spark, data_dir, "badge_events")
    load_dates = partial(
        store_dates, warehouse, read_input(spark, data_dir, "holidays")
    )
    load_people = partial(store_people, warehouse, *read_people(spark, data_dir))

    def load_events() -> None:
        validate_ids(events, "event_id", required=["badge_id", "event_time"])
        import_events(warehouse, events)

    warehouse.once(
        run_id, "dimensions", partial(run_together, spark, load_dates, load_people)
    )
    warehouse.once(run_id, "events", load_events)
    fill_daily_fact(
        warehouse, get_warehouse_period(spark).first, run_id, Backfill.daily
    )


def build_analysis_tables(
    warehouse: Warehouse, data_dir: str, run_id: str | None = None
) -> None:
    """Load the people dimensions, the reporting calendar and both swipe log fact tables."""
    spark = warehouse.spark
    log = read_input(spark, data_dir, "swipe_log")
    load_calendar = partial(store_calendar, warehouse)
    load_people = partial(store_people, warehouse, *read_people(spark, data_dir))
    load_span_fact = partial(rebuild_span_fact, warehouse, log)
    load_monthly_fact = partial(rebuild_monthly_fact, warehouse, log)
    warehouse.once(
        run_id,
        "analysis_dimensions",
        partial(run_together, spark, load_calendar, load_people),
    )
    warehouse.once(
        run_id,
        "analysis_facts",
        partial(run_together, spark, load_span_fact, load_monthly_fact),
    )


def warehouse_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the full warehouse and return the top ten student names by total hours."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_warehouse(warehouse, data_dir, run_id)
    fact = (
        warehouse.table(DAILY_FACT)
        .read()
        .withColumn("micros", hours_to_micros("total_hours"))
    )
    top_students = rank_people(
        sum_by_badge(fact), warehouse.table(STUDENTS).read(), ["name"], DEFAULT_TOP_N
    )
    return top_students.withColumnRenamed("name", "student_name")


def analysis_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the swipe log reporting tables and return monthly control totals for both facts.

    The ranking and trend reports can then use the warehouse as their data directory.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    build_analysis_tables(warehouse, data_dir, run_id)
    span_totals = (
        warehouse.table(SPAN_FACT)
        .read()
        .groupBy("date_id")
        .agg(F.count("*").alias("badges"), sum_micros(span_micros()).alias("micros"))
        .join(warehouse.table(DIM_CALENDAR).read(), "date_id")
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("badges").alias("badge_days"),
            micros_to_hours(F.sum("micros")).alias("span_hours"),
        )
    )
    session_totals = (
        warehouse.table(MONTHLY_FACT)
        .read()
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("session_count").alias("sessions"),
            F.sum(F.col("total_hours").cast("decimal(18,2)"))
            .cast("double")
            .alias("session_hours"),
        )
    )
    return span_totals.join(session_totals, MONTH_KEY, "full").fillna(
        0, ["badge_days", "sessions"]
    )


def source_to_daily_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest visits as swipe events, then build the daily fact from the stored swipes.

    If the fact is already populated, only the badge days around the new swipes are recomputed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    batch = append_visits(warehouse, read_input_with_origin(spark, data_dir, "visits"))
    if FactRecord(warehouse).is_filled():
        repair_daily_fact(warehouse, batch)
    else:
        fill_daily_fact(warehouse, run_id=run_id)
    return warehouse.table(DAILY_FACT).read()
