"""Campus attendance and occupancy reports, computed from stored badge events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatebook.functions.dates import is_weekend
from gatebook.operators.calendars import (
    build_date_range,
    build_dim_date,
    get_event_date_bounds,
    build_event_date_range,
    get_teaching_days,
    get_warehouse_period,
)
from gatebook.operators.companions import find_companion_groups
from gatebook.operators.occupancy import compute_daily_peaks, compute_hourly_occupancy
from gatebook.operators.people import build_roster, build_teacher_lookup, with_role
from gatebook.operators.presence import (
    find_absence_streaks,
    get_daily_arrivals,
    compute_attendance_rates,
)
from gatebook.operators.sessions import (
    build_closed_sessions,
    split_at_midnight,
    split_into_day_segments,
    pair_swipes,
)
from gatebook.reports.datasets import read_event_sessions
from gatebook.sources.inputs import read_input, read_people


def attendance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of teaching days each student and teacher attended, including absentees."""
    events = read_input(spark, data_dir, "badge_events")
    teaching_days = get_teaching_days(
        build_event_date_range(events), read_input(spark, data_dir, "holidays")
    )
    people = build_roster(*read_people(spark, data_dir))
    return compute_attendance_rates(
        people.select("person_type", "badge_id"), events, teaching_days
    )


def absence_streaks(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """Find long student absences, in teaching days. Open streaks run to the latest teaching day."""
    events = read_input(spark, data_dir, "badge_events")
    teaching_days = get_teaching_days(
        build_event_date_range(events), read_input(spark, data_dir, "holidays")
    )
    return find_absence_streaks(
        read_input(spark, data_dir, "students"), events, teaching_days, min_days
    )


def no_attendance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with no attendance, up to the latest event date.

    A working day in the result may indicate a missing feed.
    """
    events = read_input(spark, data_dir, "badge_events")
    period = get_warehouse_period(spark)
    segments = split_at_midnight(build_closed_sessions(pair_swipes(events)), period)
    last_event_date = get_event_date_bounds(events).select("last").scalar()
    return (
        build_dim_date(
            build_date_range(spark, period), read_input(spark, data_dir, "holidays")
        )
        .filter(F.col("date_id") <= last_event_date)
        .join(segments.select("date_id").distinct(), "date_id", "left_anti")
        .select("date_id", "day_of_week", "is_weekend", "is_holiday")
    )


def role_arrival_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of first-arrival hours by role, for weekdays and weekends."""
    time_buckets = [
        is_weekend("date_id").alias("is_weekend"),
        F.hour("arrival").alias("arrival_hour"),
    ]
    daily_arrivals = get_daily_arrivals(read_input(spark, data_dir, "badge_events"))
    teachers = build_teacher_lookup(read_input(spark, data_dir, "teachers"))
    counts = (
        with_role(daily_arrivals.groupBy("badge_id", *time_buckets).count(), teachers)
        .groupBy("role", "is_weekend", "arrival_hour")
        .agg(F.sum("count").alias("arrivals"))
    )
    total_arrivals = F.sum("arrivals").over(Window.partitionBy("role", "is_weekend"))
    return counts.withColumn("share", F.col("arrivals") / total_arrivals)


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students and teachers on campus at the start of each hour, including empty hours."""
    teachers = build_teacher_lookup(read_input(spark, data_dir, "teachers"))
    dates = build_event_date_range(read_input(spark, data_dir, "badge_events"))
    return compute_hourly_occupancy(
        split_into_day_segments(read_event_sessions(spark, data_dir)), teachers, dates
    )


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's peak occupancy and when it was first reached, for capacity planning."""
    return compute_daily_peaks(
        split_into_day_segments(read_event_sessions(spark, data_dir))
    )


def proxy_swipe_groups(
    spark: SparkSession, data_dir: str, min_dates: int = 3
) -> DataFrame:
    """Find possible proxy swiping: badge groups that repeatedly enter and exit in the same second."""
    return find_companion_groups(read_event_sessions(spark, data_dir), min_dates)
