"""Attendance fact tables. Each defines hours attended differently, so their totals do not match.

* ``daily_fact``: complete sessions, split at midnight.
* ``build_weekly_fact``: the same, plus unmatched INs, which are closed at midnight.
* ``build_span_fact``: first IN to last OUT of a date, breaks included.
* ``monthly_fact``: whole sessions, attributed to the month they start in.
"""

from __future__ import annotations

from collections.abc import Collection
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.dates import Period, date_key, year_and_month
from gatebook.functions.times import (
    to_date,
    micros_to_hours,
    micros_between,
    micros_to_rounded_hours,
    sum_micros,
)
from gatebook.operators.sessions import (
    build_closed_and_legacy_sessions,
    build_closed_sessions,
    build_complete_sessions,
    split_at_midnight,
    split_into_day_segments,
    is_in,
    is_out,
    build_legacy_sessions,
    next_is_out,
    pair_swipes,
    session_micros,
)

# Sentinel badge id for the placeholder row of a date with no attendance.
NO_ATTENDANCE = "NO_ATTENDANCE"


def _daily_aggregates(
    duration: Column, positive_count: Column, nonzero_count: Column
) -> list[Column]:
    total_hours = micros_to_hours(sum_micros(duration))
    return [
        total_hours.alias("total_hours"),
        positive_count.alias("total_sessions"),
        F.min("effective_in").alias("first_in_time"),
        F.max("effective_out").alias("last_out_time"),
        F.zeroifnull(F.try_divide(total_hours, nonzero_count)).alias(
            "avg_session_hours"
        ),
    ]


def _aggregate_by_badge_and_date(segments: DataFrame) -> DataFrame:
    duration = F.col("micros")
    measures = _daily_aggregates(
        duration, F.count_if(duration > 0), F.count_if(duration != 0)
    )
    return segments.groupBy("badge_id", "date_id").agg(*measures)


def daily_fact(paired: DataFrame, period: Period | None = None) -> DataFrame:
    """Aggregate hours per badge and date from complete sessions, ignoring unpaired swipes."""
    return _aggregate_by_badge_and_date(
        split_into_day_segments(build_complete_sessions(paired), period)
    )


def build_weekly_fact(
    paired: DataFrame, period: Period | None = None, legacy: bool = False
) -> DataFrame:
    """Aggregate hours per badge and date, closing each unmatched IN at midnight.

    These sessions can overlap later ones, so a date may exceed 24 hours. With ``legacy``, the
    results match the legacy weekly load, including its negative hours.
    """
    sessions = (
        build_legacy_sessions(paired) if legacy else build_closed_sessions(paired)
    )
    return _aggregate_by_badge_and_date(split_at_midnight(sessions, period))


class AttendanceRule(Enum):
    """The rule used to compute hours when loading the daily attendance fact."""

    DAILY = "daily"
    WEEKLY = "weekly"
    LEGACY_WEEKLY = "legacy_weekly"

    def fact(self, paired: DataFrame, period: Period) -> DataFrame:
        """Aggregate hours per badge and date within ``period`` using this rule."""
        if self is AttendanceRule.DAILY:
            return daily_fact(paired, period)
        return build_weekly_fact(
            paired, period, legacy=self is AttendanceRule.LEGACY_WEEKLY
        )


def compute_daily_subtotals(
    events: DataFrame,
    dates: DataFrame,
    period: Period | None,
    rules: Collection[AttendanceRule],
) -> DataFrame:
    """Compute narrow subtotals for ``build_fact_from_subtotals``, pairing once for all ``rules``.

    ``dates`` maps each requested ``date_id`` in ``period`` to its ``rule`` and is broadcast. A badge
    has one subtotal per date, or several if it is a hot key paired across multiple tasks.
    """
    rule, duration = F.col("rule"), F.col("micros")
    sessions = build_closed_and_legacy_sessions(
        pair_swipes(events, "slice"),
        "slice",
        next_is_out().alias("is_complete"),
        readings=sorted({r is AttendanceRule.LEGACY_WEEKLY for r in rules}),
    )
    segments = (
        split_at_midnight(sessions, period)
        .join(F.broadcast(dates.select("date_id", "rule")), "date_id")
        .filter(F.col("is_legacy") == (rule == AttendanceRule.LEGACY_WEEKLY.value))
        .filter(
            (rule != AttendanceRule.DAILY.value)
            | (F.col("is_complete") & (duration > 0))
        )
    )
    first_in = F.min("effective_in")
    last_out = F.max("effective_out")
    subtotals = segments.groupBy("badge_id", "slice", "date_id").agg(
        first_in.alias("effective_in"),
        last_out.alias("effective_out"),
        # Store time away instead of time attended: it is zero for one session and compresses well.
        (micros_between(first_in, last_out) - F.sum(duration)).alias("micros_away"),
        F.count_if(duration > 0).alias("positive"),
        F.count_if(duration < 0).alias("negative"),
    )
    return subtotals.drop("slice")


def build_fact_from_subtotals(subtotals: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``compute_daily_subtotals`` output into fact rows by badge, date and ``group_cols``."""
    duration = micros_between("effective_in", "effective_out") - F.col("micros_away")
    measures = _daily_aggregates(
        duration, F.sum("positive"), F.sum("positive") + F.sum("negative")
    )
    return subtotals.groupBy("badge_id", "date_id", *group_cols).agg(*measures)


def build_partitioned_fact(subtotals: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the fact from subtotals, partitioned to be written by date without another shuffle.

    ``dates`` gives the number of output ``files`` for each ``date_id`` and is broadcast.
    """
    file_bucket = F.pmod(F.xxhash64("badge_id"), F.col("files").cast("int")).alias(
        "file"
    )
    bucketed = subtotals.join(F.broadcast(dates.select("date_id", "files")), "date_id")
    bucketed = bucketed.select(*subtotals.columns, file_bucket).repartition(
        "date_id", "file"
    )
    # Sort for better compression: consecutive badge ids share all but their last digits.
    return (
        build_fact_from_subtotals(bucketed, "file")
        .drop("file")
        .sortWithinPartitions("date_id", "badge_id")
    )


def build_no_attendance_rows(dates: DataFrame) -> DataFrame:
    """Build a zero-valued fact row per date to distinguish empty days from days never loaded."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return dates.select(
        F.lit(NO_ATTENDANCE).alias("badge_id"),
        "date_id",
        F.lit(0.0).alias("total_hours"),
        F.lit(0).cast("long").alias("total_sessions"),
        null_timestamp.alias("first_in_time"),
        null_timestamp.alias("last_out_time"),
        F.lit(0.0).alias("avg_session_hours"),
    )


def is_no_attendance_row() -> Column:
    """Return whether a fact row is a placeholder from ``build_no_attendance_rows``."""
    return (F.col("badge_id") == NO_ATTENDANCE) & F.isnull("first_in_time")


def compute_day_spans(
    events: DataFrame, *measures: Column, within: Collection[str] = ()
) -> DataFrame:
    """Compute the first IN, last OUT and any extra ``measures`` per badge and ``full_date``.

    ``within`` lists additional grouping columns.
    """
    return events.groupBy(
        "badge_id", *within, to_date("event_time").alias("full_date")
    ).agg(
        F.min(F.when(is_in(), F.col("event_time"))).alias("first_in_time"),
        F.max(F.when(is_out(), F.col("event_time"))).alias("last_out_time"),
        *measures,
    )


def span_micros() -> Column:
    """Return a day span's duration: negative if the OUT precedes the IN, null if either is missing."""
    return micros_between("first_in_time", "last_out_time")


def build_span_fact(spans: DataFrame) -> DataFrame:
    """Convert day spans to the daily fact schema with an integer date key. A span is one session."""
    return spans.withColumn("total_hours", micros_to_hours(span_micros())).select(
        "badge_id",
        date_key("full_date").alias("date_id"),
        "total_hours",
        F.lit(1).cast("long").alias("total_sessions"),
        "first_in_time",
        "last_out_time",
        F.col("total_hours").alias("avg_session_hours"),
    )


def monthly_fact(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate hours (to two decimals) and session counts by badge, ``group_cols`` and month."""
    return sessions.groupBy(
        "badge_id", *group_cols, *year_and_month(to_date("in_time"))
    ).agg(
        micros_to_rounded_hours(F.sum(session_micros())).alias("total_hours"),
        F.count("*").alias("session_count"),
    )
