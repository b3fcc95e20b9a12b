"""Transformations for visits: possibly overlapping intervals with an IN and an OUT time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.times import (
    day_start,
    micros_to_hours,
    micros_between,
    sum_micros,
)
from gatebook.operators.keys import with_ordered_surrogate_ids
from gatebook.operators.sessions import IN, OUT, split_into_day_segments
from gatebook.operators.skew import with_preceding_max


def _with_tiebreak(visits: DataFrame) -> DataFrame:
    """Hash all columns into ``tiebreak``. Extra columns let duplicate visits spread across tasks."""
    tiebreak = F.xxhash64(*visits.columns).alias("tiebreak")
    return visits.select("badge_id", "in_time", "out_time", tiebreak)


def _event_struct(time_col: str, event_type: str) -> Column:
    return F.struct(
        F.col(time_col).alias("event_time"), F.lit(event_type).alias("event_type")
    )


def visit_events(visits: DataFrame, after_id: int = 0) -> DataFrame:
    """Explode visits into IN and OUT events, dropping events with a null badge or timestamp.

    New IDs exceed ``after_id`` and increase with time per badge, with IN before OUT on ties.
    """
    event_pair = F.array(_event_struct("in_time", IN), _event_struct("out_time", OUT))
    events = (
        _with_tiebreak(visits)
        .select("badge_id", F.inline(event_pair), "tiebreak")
        .filter(F.col("badge_id").isNotNull() & F.col("event_time").isNotNull())
    )
    order_cols = ["event_time", "event_type", "tiebreak"]
    return with_ordered_surrogate_ids(
        events, "event_id", "badge_id", order_cols, after_id
    ).drop("tiebreak")


def compute_covered_hours(visits: DataFrame) -> DataFrame:
    """Compute booked hours and hours covered by at least one visit, per badge and date.

    Overlapping intervals are merged in start order: each segment adds only the time past the latest
    preceding end. It starts a new interval if it begins after that end or is the first of its date.
    """
    valid_visits = visits.filter(
        F.col("badge_id").isNotNull() & (F.col("in_time") < F.col("out_time"))
    )
    segments = split_into_day_segments(_with_tiebreak(valid_visits))
    order_cols = ["effective_in", "tiebreak"]
    segments_with_max = with_preceding_max(
        segments, ["badge_id"], order_cols, "effective_out", "reach"
    )
    start = F.col("effective_in")
    end = F.col("effective_out")
    prev_max_end = F.col("reach")
    added_micros = micros_between(
        F.greatest(start, prev_max_end), F.greatest(end, prev_max_end)
    )
    starts_interval = (
        prev_max_end.isNull()
        | (prev_max_end < start)
        | (prev_max_end <= day_start("date_id"))
    )
    return segments_with_max.groupBy("badge_id", "date_id").agg(
        F.count("*").alias("visit_count"),
        micros_to_hours(sum_micros("micros")).alias("booked_hours"),
        micros_to_hours(F.sum(added_micros)).alias("present_hours"),
        F.count_if(starts_interval).alias("stretches"),
    )
