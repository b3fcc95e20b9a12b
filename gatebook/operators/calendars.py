"""Date dimensions. They have one row per date, so their size is independent of swipe volume."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import (
    Period,
    date_key,
    day_of_week,
    explode_date_range,
    is_weekend,
)
from gatebook.operators.sessions import swipe_date

WAREHOUSE_PERIOD_CONF_KEY = "spark.gatebook.warehousePeriod"
REPORT_PERIOD_CONF_KEY = "spark.gatebook.reportPeriod"


def get_warehouse_period(spark: SparkSession) -> Period:
    """Return the warehouse date dimension's range. The daily fact table starts on the same date."""
    return Period.parse(
        spark.conf.get(WAREHOUSE_PERIOD_CONF_KEY, "2026-01-01/2027-12-31")
    )


def get_report_period(spark: SparkSession) -> Period:
    """Return the report calendar's range. Logged swipes outside it produce no day span."""
    return Period.parse(spark.conf.get(REPORT_PERIOD_CONF_KEY, "2024-01-01/2025-12-31"))


def build_date_range(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``date_id`` row per date in the period."""
    offsets = spark.range(len(period), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(period.first), F.col("id").cast("int")).alias("date_id")
    )


def get_event_date_bounds(events: DataFrame) -> DataFrame:
    """Return one row with the ``first`` and ``last`` swipe dates, both null for empty input."""
    day = swipe_date(events)
    return events.agg(F.min(day).alias("first"), F.max(day).alias("last"))


def collect_swipe_dates(events: DataFrame) -> list[date]:
    """Collect the distinct swipe dates in order. The result size is bounded by the date range."""
    return sorted(
        day for (day,) in events.select(swipe_date(events)).distinct().collect()
    )


def build_labelled_dates(
    spark: SparkSession, label_col: str, labels: Mapping[date, object]
) -> DataFrame:
    """Return one ``date_id`` per key of ``labels``, with its value in the string column ``label_col``."""
    # A single JSON literal keeps query planning fast, even with thousands of dates.
    labels_json = json.dumps({str(day): str(label) for day, label in labels.items()})
    entries = F.explode(F.from_json(F.lit(labels_json), "MAP<STRING, STRING>")).alias(
        "date_id", label_col
    )
    labelled_dates = spark.range(1, numPartitions=1).select(entries)
    return labelled_dates.withColumn("date_id", F.col("date_id").cast("date"))


def count_swipes_per_date(events: DataFrame) -> dict[date, int]:
    """Return the swipe count for each date that has swipes."""
    return dict(events.groupBy(swipe_date(events)).count().collect())


def build_event_date_range(events: DataFrame) -> DataFrame:
    """Return one ``date_id`` per date from the first swipe through the last, with no gaps."""
    return get_event_date_bounds(events).select(
        explode_date_range("first", "last").alias("date_id")
    )


def build_dim_date(dates: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Build the warehouse date dimension with ISO weeks. ``is_holiday`` is false without ``holidays``."""
    if holidays is None:
        dates = dates.withColumn("is_holiday", F.lit(False))
    else:
        holiday_flags = holidays.select(
            "date_id", F.lit(True).alias("is_holiday")
        ).distinct()
        dates = dates.join(holiday_flags, "date_id", "left").fillna(
            {"is_holiday": False}
        )
    return dates.select(
        "date_id",
        F.year("date_id").alias("year"),
        F.month("date_id").alias("month"),
        F.dayofmonth("date_id").alias("day"),
        day_of_week("date_id").alias("day_of_week"),
        F.weekofyear("date_id").alias("week_of_year"),
        is_weekend("date_id").alias("is_weekend"),
        "is_holiday",
    )


def build_dim_calendar(dates: DataFrame) -> DataFrame:
    """Build the report calendar, with an integer key, weekday names and a 0/1 weekend flag."""
    return dates.withColumnRenamed("date_id", "full_date").select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        is_weekend("full_date").cast("int").alias("is_weekend"),
    )


def build_report_calendar(spark: SparkSession) -> DataFrame:
    """Build the calendar for the period returned by ``get_report_period``."""
    return build_dim_calendar(build_date_range(spark, get_report_period(spark)))


def get_teaching_days(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the non-holiday weekdays, with a zero-based ``day_number``."""
    teaching_days = build_dim_date(dates, holidays).filter(
        ~F.col("is_weekend") & ~F.col("is_holiday")
    )
    sorted_dates = teaching_days.agg(
        F.sort_array(F.collect_list("date_id")).alias("dates")
    )
    return sorted_dates.select(F.posexplode("dates").alias("day_number", "date_id"))
