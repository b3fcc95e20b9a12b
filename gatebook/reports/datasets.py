"""The derived data that several reports start from.

Warehouse reports work on ``badge_events`` and count complete sessions. Analysis reports work on
the text ``swipe_log`` and count day spans or monthly totals. Given a warehouse, both read the facts
stored there, so the swipes are paired and the log is parsed once for all reports.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import Period, date_key, date_from_key
from gatebook.functions.times import hours_to_micros
from gatebook.operators.calendars import get_report_period
from gatebook.operators.facts import (
    AttendanceRule,
    compute_day_spans,
    monthly_fact,
    span_micros,
)
from gatebook.operators.sessions import (
    build_complete_sessions,
    split_into_day_segments,
    build_loose_sessions,
    pair_swipes,
    session_micros,
)
from gatebook.operators.validation import parse_swipe_log
from gatebook.sources.fact_record import FactRecord
from gatebook.sources.folders import Folder
from gatebook.sources.inputs import input_format, read_input
from gatebook.sources.table import Table, TableSpec
from gatebook.sources.warehouse import (
    DAILY_FACT,
    EVENTS,
    MONTHLY_FACT,
    SPAN_FACT,
    Warehouse,
)


def read_paired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored swipes, each with its badge's next swipe."""
    return pair_swipes(read_input(spark, data_dir, "badge_events"))


def read_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete sessions of the stored swipes, with their length as ``micros``."""
    return build_complete_sessions(read_paired_events(spark, data_dir)).withColumn(
        "micros", session_micros()
    )


def read_daily_fact_if_current(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """A warehouse's daily fact, if it is known to hold just the complete sessions of all swipes.

    It does not if it is behind a delivery, starts after the first swipe or has weekly dates.
    """
    warehouse = Warehouse(spark, data_dir)
    record = FactRecord(warehouse)
    if not record.is_filled() or record.uncounted():
        return None
    fact = Table(warehouse.folder, DAILY_FACT)
    stored = fact.partitions() | Table(warehouse.folder, EVENTS).partitions()
    dates = Period.spanning([date.fromisoformat(day) for day in stored]).dates()
    return (
        fact.read() if record.by_rule(dates) == {AttendanceRule.DAILY: dates} else None
    )


def read_attendance_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``micros`` of complete sessions, in rows that each lie within one ``date_id``."""
    stored = read_daily_fact_if_current(spark, data_dir)
    if stored is None:
        return split_into_day_segments(read_event_sessions(spark, data_dir))
    return stored.withColumn("micros", hours_to_micros("total_hours"))


def filter_by_dimension(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Keep the rows of a dimension's badges.

    If the dimension is small enough to broadcast, Spark moves this semi join down to the scan and
    other badges' swipes are never parsed or shuffled. Otherwise it stays after the aggregation.
    """
    return rows.join(dimension.select("badge_id"), "badge_id", "left_semi")


def _read_stored_log_fact(
    spark: SparkSession, data_dir: str, fact: TableSpec
) -> DataFrame | None:
    table = Table(Folder(spark, data_dir), fact)
    if input_format(spark, data_dir, "swipe_log") is None and table.folder.exists():
        return table.read_finished()
    return None


def read_log_spans(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """The log's day spans on the calendar's dates in ``period``, each ``micros`` long."""
    calendar = get_report_period(spark)
    period = calendar if period is None else period.overlap(calendar)
    stored = _read_stored_log_fact(spark, data_dir, SPAN_FACT)
    if stored is None:
        spans = compute_day_spans(
            parse_swipe_log(read_input(spark, data_dir, "swipe_log"), period)
        )
    else:
        keys = date_key(F.lit(period.first)), date_key(F.lit(period.last))
        stored = stored.filter(
            F.col("month_id").between(*((key / 100).cast("int") for key in keys))
        )
        spans = stored.filter(F.col("date_id").between(*keys)).select(
            "badge_id",
            date_from_key("date_id").alias("full_date"),
            "first_in_time",
            "last_out_time",
        )
    return spans.withColumn("micros", span_micros())


def read_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's loose sessions, with the ``person_type`` recorded on their IN."""
    swipes = parse_swipe_log(read_input(spark, data_dir, "swipe_log"))
    return build_loose_sessions(pair_swipes(swipes), "person_type")


def read_log_monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's monthly fact. A filter on its ``year`` skips the stored folders of other years."""
    stored = _read_stored_log_fact(spark, data_dir, MONTHLY_FACT)
    if stored is None:
        return monthly_fact(read_log_sessions(spark, data_dir), "person_type")
    year = (F.col("month_id") / 100).cast("int")
    return stored.withColumn("year", year).drop("fact_id", "month_id")
