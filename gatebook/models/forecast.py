"""A short-term forecast of daily student hours per department.

The baseline is an exponentially weighted average of the department's history for the same weekday.
Holidays are excluded from it and are forecast by scaling it by the ratio seen on past holidays.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatebook.functions.dates import Period, explode_date_range
from gatebook.functions.times import to_date, micros_to_hours, sum_micros
from gatebook.operators.calendars import (
    build_date_range,
    build_dim_date,
    get_event_date_bounds,
)
from gatebook.operators.people import deduplicate_by_badge
from gatebook.operators.sessions import (
    build_complete_sessions,
    split_into_day_segments,
    pair_swipes,
)
from gatebook.sources.inputs import read_input

HALF_LIFE_DAYS = 14


def department_days(
    sessions: DataFrame, students: DataFrame, period: Period, start: date
) -> DataFrame:
    """Return hours per department for every date in ``period``, zero where there is no attendance.

    ``known_hours`` excludes sessions that had not ended before ``start``.
    """
    known_micros = F.when(to_date("out_time") < start, F.col("micros"))
    per_badge = (
        split_into_day_segments(sessions, period)
        .groupBy("badge_id", "date_id")
        .agg(F.sum("micros").alias("actual"), F.sum(known_micros).alias("known"))
    )
    attendance = per_badge.join(deduplicate_by_badge(students), "badge_id")
    all_dates = explode_date_range(F.lit(period.first), F.lit(period.last))
    date_spine = (
        students.select("department").distinct().withColumn("date_id", all_dates)
    )
    return (
        date_spine.unionByName(attendance, allowMissingColumns=True)
        .groupBy("department", "date_id")
        .agg(
            micros_to_hours(F.zeroifnull(sum_micros("actual"))).alias("actual_hours"),
            micros_to_hours(F.zeroifnull(sum_micros("known"))).alias("known_hours"),
        )
    )


def with_forecast(days: DataFrame, is_history: Column, start: date) -> DataFrame:
    """Add ``forecast_hours`` to daily department rows already joined to the date dimension.

    Window partitions hold one row per date of the history and the forecast horizon.
    """
    known_hours = F.col("known_hours")
    is_holiday = F.col("is_holiday")
    level = F.col("level")
    department_window = Window.partitionBy("department")
    weekday_window = Window.partitionBy("department", "day_of_week")

    decay = F.pow(0.5, F.date_diff(F.lit(start), "date_id") / HALF_LIFE_DAYS)
    weight = F.when(is_history & ~is_holiday, decay)
    baseline = F.try_divide(
        F.sum(weight * known_hours).over(weekday_window),
        F.sum(weight).over(weekday_window),
    )

    def sum_past_holidays(value: Column) -> Column:
        return F.sum(F.when(is_history & is_holiday, value)).over(department_window)

    holiday_factor = F.zeroifnull(
        F.try_divide(sum_past_holidays(known_hours), sum_past_holidays(level))
    )
    forecast = level * F.when(is_holiday, holiday_factor).otherwise(1.0)
    return days.withColumn("level", F.zeroifnull(baseline)).withColumn(
        "forecast_hours", forecast
    )


def department_hours_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 5, 16), days: int = 14
) -> DataFrame:
    """Return each department's forecast and actual daily hours from ``start`` onwards."""
    horizon = Period(start, start + timedelta(days=days - 1))
    events = read_input(spark, data_dir, "badge_events")
    first_swipe_date = get_event_date_bounds(events).first()["first"]
    period = Period(min(first_swipe_date or start, start), horizon.last)
    sessions = build_complete_sessions(pair_swipes(events))
    series = department_days(
        sessions, read_input(spark, data_dir, "students"), period, start
    )
    calendar = build_dim_date(
        build_date_range(spark, period), read_input(spark, data_dir, "holidays")
    )
    series = series.join(calendar, "date_id")
    forecast = with_forecast(series, F.col("date_id") < start, start)
    forecast = forecast.filter(horizon.contains("date_id"))
    return forecast.select("department", "date_id", "actual_hours", "forecast_hours")
