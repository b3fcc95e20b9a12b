"""Concurrent badge occupancy. Sessions are half-open intervals: IN inclusive, OUT exclusive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook.functions.times import (
    MICROS_PER_HOUR,
    at_hour,
    to_date,
    day_end,
    micros_between,
    minute_of_day,
    to_whole_units,
)
from gatebook.operators.people import STUDENT_ROLE, TEACHER_ROLE, with_role


def _next_full_hour(time_col: str) -> Column:
    """Round ``time_col`` up to a full hour of the segment's date, from 0 to 24."""
    since_midnight = micros_between(F.col("date_id").cast("timestamp_ntz"), time_col)
    return to_whole_units(since_midnight + (MICROS_PER_HOUR - 1), MICROS_PER_HOUR).cast(
        "int"
    )


def _sum_badges_for_role(role: str) -> Column:
    return F.sum(F.when(F.col("role") == role, F.col("badges")))


def compute_hourly_occupancy(
    segments: DataFrame, people: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count students and teachers inside at each full hour of ``dates``, using roles from ``people``.

    At most 24 segments per badge and date cover an hour boundary, so the join is not skewed.
    Segments with the same hour range are pre-aggregated before the range is exploded.
    """
    hour_ranges = segments.select(
        "badge_id",
        "date_id",
        _next_full_hour("effective_in").alias("first_hour"),
        (_next_full_hour("effective_out") - 1).alias("last_hour"),
    ).filter("first_hour <= last_hour")
    counts = (
        with_role(hour_ranges, people)
        .groupBy("date_id", "role", "first_hour", "last_hour")
        .agg(F.count("*").alias("badges"))
        .withColumn("hour", F.explode(F.sequence("first_hour", "last_hour")))
        .groupBy("date_id", "hour")
        .agg(
            _sum_badges_for_role(STUDENT_ROLE).alias("students"),
            _sum_badges_for_role(TEACHER_ROLE).alias("teachers"),
        )
    )
    hour_spine = dates.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hour_spine.join(counts, ["date_id", "hour"], "left").select(
        at_hour("date_id", "hour").alias("instant"),
        F.zeroifnull("students").alias("students_inside"),
        F.zeroifnull("teachers").alias("teachers_inside"),
    )


def _occupancy_delta(time_col: str, delta: int) -> Column:
    return F.struct(F.col(time_col).alias("instant"), F.lit(delta).alias("change"))


def _earliest_peak(occupancy: Column, timestamp: Column) -> Column:
    return F.min(
        F.struct((-occupancy).alias("negated_level"), timestamp.alias("instant"))
    ).alias("peak")


def compute_daily_peaks(segments: DataFrame) -> DataFrame:
    """Compute each date's peak occupancy and the earliest time it is reached.

    Occupancy is a running sum of entries and exits. To avoid summing a whole date in one task, the
    peak and net change are computed per minute, then accumulated over at most 1,440 rows per date.
    """
    deltas = F.inline(
        F.array(
            _occupancy_delta("effective_in", 1), _occupancy_delta("effective_out", -1)
        )
    )
    changes = (
        segments.select("date_id", deltas)
        .filter(F.col("instant") < day_end("date_id"))
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {"date_id": to_date("instant"), "minute": minute_of_day("instant")}
        )
    )
    minute_window = Window.partitionBy("date_id", "minute").orderBy("instant")
    minute_stats = (
        changes.withColumn("level", F.sum("change").over(minute_window))
        .groupBy("date_id", "minute")
        .agg(
            F.sum("change").alias("net"),
            _earliest_peak(F.col("level"), F.col("instant")),
        )
    )
    start_occupancy = F.sum("net").over(
        Window.partitionBy("date_id").orderBy("minute")
    ) - F.col("net")
    return (
        minute_stats.withColumn("level", start_occupancy - F.col("peak.negated_level"))
        .groupBy("date_id")
        .agg(_earliest_peak(F.col("level"), F.col("peak.instant")))
        .select(
            "date_id",
            (-F.col("peak.negated_level")).alias("peak_badges"),
            F.col("peak.instant").alias("peak_time"),
        )
    )
