"""Full refresh of the two fact tables derived from the swipe log.

Both are partitioned by month. A failed rebuild leaves the last committed data intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatebook.functions.dates import date_from_key, month_key, year_and_month
from gatebook.operators.calendars import get_report_period
from gatebook.operators.facts import compute_day_spans, monthly_fact, build_span_fact
from gatebook.operators.keys import with_surrogate_ids
from gatebook.operators.sessions import build_loose_sessions, pair_swipes
from gatebook.operators.validation import parse_swipe_log
from gatebook.sources.inputs import read_input
from gatebook.sources.warehouse import MONTHLY_FACT, SPAN_FACT, Warehouse


def rebuild_span_fact(warehouse: Warehouse, log: DataFrame) -> None:
    """Overwrite the span fact using the log's swipes within the reporting period."""
    spans = compute_day_spans(parse_swipe_log(log, get_report_period(warehouse.spark)))
    month_id = month_key(*year_and_month(date_from_key("date_id")))
    warehouse.table(SPAN_FACT).replace_all(
        build_span_fact(spans).withColumn("month_id", month_id)
    )


def rebuild_monthly_fact(warehouse: Warehouse, log: DataFrame) -> None:
    """Overwrite the monthly fact. ``fact_id`` values are deterministic for a given log."""
    sessions = build_loose_sessions(pair_swipes(parse_swipe_log(log)), "person_type")
    fact = monthly_fact(sessions, "person_type")
    fact = fact.withColumn("month_id", month_key("year", "month"))
    warehouse.table(MONTHLY_FACT).replace_all(
        with_surrogate_ids(fact, "fact_id", MONTHLY_FACT.key)
    )


def span_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the span fact: the time from first IN to last OUT per badge and calendar date."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_span_fact(warehouse, read_input(spark, data_dir, "swipe_log"))
    return warehouse.table(SPAN_FACT).read().drop("month_id")


def monthly_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly fact: hours and sessions per badge and month. Any swipe ends a session."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_monthly_fact(warehouse, read_input(spark, data_dir, "swipe_log"))
    return warehouse.table(MONTHLY_FACT).read().drop("month_id")
