"""Day-level attendance. A badge is present on any date on which it has an IN.

The teaching days are broadcast, since they have at most one narrow row per calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.times import to_date
from gatebook.operators.sessions import is_in


def get_daily_arrivals(events: DataFrame) -> DataFrame:
    """Return one row per badge and ``date_id`` attended, with the first IN as ``arrival``."""
    badge_days = events.filter(is_in()).groupBy(
        "badge_id", to_date("event_time").alias("date_id")
    )
    return badge_days.agg(F.min("event_time").alias("arrival"))


def _get_teaching_day_arrivals(
    events: DataFrame, teaching_days: DataFrame
) -> DataFrame:
    return get_daily_arrivals(events).join(F.broadcast(teaching_days), "date_id")


def _count_teaching_days(teaching_days: DataFrame) -> Column:
    return teaching_days.agg(F.count("*")).scalar()


def compute_attendance_rates(
    people: DataFrame, events: DataFrame, teaching_days: DataFrame
) -> DataFrame:
    """Add ``teaching_days`` and ``days_present`` counts and the attendance ``rate`` to ``people``."""
    days_present = (
        _get_teaching_day_arrivals(events, teaching_days).groupBy("badge_id").count()
    )
    with_counts = people.join(days_present, "badge_id", "left").select(
        *people.columns,
        _count_teaching_days(teaching_days).alias("teaching_days"),
        F.zeroifnull("count").alias("days_present"),
    )
    return with_counts.withColumn("rate", F.try_divide("days_present", "teaching_days"))


def find_absence_streaks(
    people: DataFrame, events: DataFrame, teaching_days: DataFrame, min_days: int
) -> DataFrame:
    """Find absences of at least ``min_days`` consecutive teaching days for each badge in ``people``.

    Streaks are computed as the gaps between days attended, avoiding a row per person and missed day.
    Each badge's array of days is bounded by the length of the calendar.
    """
    attended = _get_teaching_day_arrivals(events, teaching_days).groupBy("badge_id")
    attended = attended.agg(F.sort_array(F.collect_list("day_number")).alias("days"))
    badges = people.select("badge_id").distinct().join(attended, "badge_id", "left")
    days = F.coalesce("days", F.array())
    gaps = F.arrays_zip(
        F.array_prepend(days, -1).alias("seen"),
        F.array_append(days, F.col("day_count")).alias("back"),
    )
    streaks = (
        badges.withColumn("day_count", _count_teaching_days(teaching_days).cast("int"))
        .select("badge_id", "day_count", F.inline(gaps))
        .select(
            "badge_id",
            (F.col("seen") + 1).alias("first_number"),
            (F.col("back") - 1).alias("last_number"),
            (F.col("back") - F.col("seen") - 1).cast("long").alias("days_absent"),
            (F.col("back") == F.col("day_count")).alias("is_open"),
        )
        .filter(F.col("days_absent") >= max(min_days, 1))
    )
    date_lookup = teaching_days.select("day_number", "date_id")
    return (
        streaks.join(
            F.broadcast(date_lookup.toDF("first_number", "first_day")), "first_number"
        )
        .join(F.broadcast(date_lookup.toDF("last_number", "last_day")), "last_number")
        .select("badge_id", "first_day", "last_day", "days_absent", "is_open")
    )
