"""Sessionize badge swipes and split sessions into daily segments.

Each sessionization rule takes the output of ``pair_swipes`` and differs in how a session ends:

* ``build_complete_sessions``: only at an OUT that immediately follows the IN.
* ``build_closed_sessions``: at that OUT, falling back to the next midnight.
* ``build_loose_sessions``: at the next swipe of any type.
* ``build_legacy_sessions``: like the closed rule, with the quirks of the legacy weekly load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.dates import Period, explode_date_range
from gatebook.functions.times import (
    to_date,
    day_end,
    day_start,
    micros_to_hours,
    micros_between,
)
from gatebook.operators.skew import prefilter_by_keys, with_lead

IN = "IN"
OUT = "OUT"
# Order each badge's swipes by time, breaking ties by event ID.
SWIPE_ORDER = ("event_time", "event_id")
SWIPE_COLUMNS = ("event_id", "badge_id", "event_time", "event_type")


def is_in() -> Column:
    """Return whether a swipe is an IN."""
    return F.col("event_type") == IN


def is_out() -> Column:
    """Return whether a swipe is an OUT."""
    return F.col("event_type") == OUT


def next_is_out() -> Column:
    """Return whether a paired swipe is immediately followed by an OUT. Never null."""
    return F.col("next_event_type").eqNullSafe(OUT)


def swipe_sort_key() -> Column:
    """Return a struct that sorts in swipe order, for use with ``min`` and ``max``."""
    return F.struct(*SWIPE_ORDER, "event_type")


def swipe_date(events: DataFrame) -> Column:
    """Return the swipe date, preferring the partition column to enable partition pruning."""
    return to_date("event_date" if "event_date" in events.columns else "event_time")


def session_micros() -> Column:
    """Return the session duration in microseconds."""
    return micros_between("in_time", "out_time")


def session_hours() -> Column:
    """Return the session duration in hours, aliased as ``session_hours``."""
    return micros_to_hours(session_micros()).alias("session_hours")


def pair_swipes(events: DataFrame, slice_col: str | None = None) -> DataFrame:
    """Add the ID, time and type of the badge's next swipe, regardless of the time gap."""
    lead_cols = ["event_id", "event_time", "event_type"]
    return with_lead(events, ["badge_id"], SWIPE_ORDER, lead_cols, slice_col)


def find_boundary_badges(events: DataFrame, period: Period) -> DataFrame:
    """Return the few badges that may have a complete session crossing a ``period`` boundary.

    A badge qualifies if its first swipe since the period start is an OUT, or its last swipe in the
    period is an IN. Earlier dates are not read. Timestamp ties conservatively include the badge.
    """
    event_date = swipe_date(events)
    event_time = F.col("event_time")
    time_in_period = F.when(event_date <= period.last, event_time)
    first_is_out = F.min(F.when(is_out(), event_time)) == F.min(event_time)
    last_is_in = F.max(F.when(is_in(), time_in_period)) == F.max(time_in_period)
    by_badge = events.filter(event_date >= period.first).groupBy("badge_id")
    return (
        by_badge.agg((first_is_out | last_is_in).alias("may"))
        .filter("may")
        .select("badge_id")
    )


def get_period_and_boundary_swipes(
    events: DataFrame, period: Period, badges: DataFrame | None = None
) -> DataFrame:
    """Return the swipes needed for attendance in ``period``, so short reloads pair few rows.

    Includes all swipes in the period, plus each badge's nearest swipe before and after it,
    regardless of the time gap. If ``badges`` is given, boundary swipes are only guaranteed for
    those badges: a fixed-size prefilter drops most other badges' history during the scan.
    """
    event_date = swipe_date(events)
    period_swipes = events.filter(period.contains(event_date)).select(*SWIPE_COLUMNS)
    history = events.filter(~period.contains(event_date))
    if badges is not None:
        history = prefilter_by_keys(history, badges, "badge_id")
    nearest = history.groupBy("badge_id").agg(
        F.max(F.when(event_date < period.first, swipe_sort_key())).alias("before"),
        F.min(F.when(event_date > period.last, swipe_sort_key())).alias("after"),
    )
    boundary_swipes = nearest.select("badge_id", F.inline(F.array("before", "after")))
    return period_swipes.unionByName(
        boundary_swipes.filter(F.col("event_time").isNotNull())
    )


def _build_sessions(
    paired: DataFrame, out_time: Column, *extra_cols: Column | str
) -> DataFrame:
    return paired.filter(is_in()).select(
        F.col("event_id").alias("in_event_id"),
        "badge_id",
        F.col("event_time").alias("in_time"),
        out_time.alias("out_time"),
        *extra_cols,
    )


def build_complete_sessions(paired: DataFrame) -> DataFrame:
    """Build a session per IN immediately followed by an OUT. A badge's sessions never overlap."""
    out_event_id = F.col("next_event_id").alias("out_event_id")
    return _build_sessions(
        paired.filter(next_is_out()), F.col("next_event_time"), out_event_id
    )


def build_loose_sessions(paired: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a session from each IN to its next swipe, if any, keeping the IN's ``extra_cols``."""
    next_time = F.col("next_event_time")
    return _build_sessions(paired.filter(next_time.isNotNull()), next_time, *extra_cols)


def _closed_session_end() -> Column:
    out_time = F.when(next_is_out(), F.col("next_event_time"))
    return F.struct(
        F.coalesce(out_time, day_end("event_time")).alias("out_time"),
        to_date(F.coalesce(out_time, "event_time")).alias("last_date"),
    )


def _legacy_session_end() -> Column:
    out_time = F.when(
        next_is_out() | F.col("next_event_type").isNull(), F.col("next_event_time")
    )
    return F.struct(
        F.coalesce(out_time, day_end("event_time")).alias("out_time"),
        to_date(F.coalesce("next_event_time", "event_time")).alias("last_date"),
    )


def _build_sessions_with_end(
    paired: DataFrame, end: Column, *extra_cols: Column | str
) -> DataFrame:
    return _build_sessions(
        paired, end.out_time, *extra_cols, end.last_date.alias("last_date")
    )


def build_closed_sessions(paired: DataFrame) -> DataFrame:
    """Build a session for every IN, closing it at the next midnight if it has no matching OUT.

    Such sessions are flagged ``is_incomplete``. ``last_date`` is the last date a session counts on.
    """
    return _build_sessions_with_end(
        paired, _closed_session_end(), (~next_is_out()).alias("is_incomplete")
    )


def build_legacy_sessions(paired: DataFrame) -> DataFrame:
    """Build a session for every IN as the legacy weekly load did, for migration reconciliation.

    A null event type is treated as an OUT. A session closed at midnight still counts on every date
    through that of the next swipe, where it ends before it starts and yields negative hours.
    """
    return _build_sessions_with_end(paired, _legacy_session_end())


def build_closed_and_legacy_sessions(
    paired: DataFrame,
    *extra_cols: Column | str,
    readings: Sequence[bool] = (False, True),
) -> DataFrame:
    """Build a session per IN for each ``is_legacy`` value in ``readings``, in a single pass."""
    is_legacy = F.col("is_legacy")
    exploded = paired.filter(is_in()).withColumn(
        "is_legacy", F.explode(F.lit(list(readings)))
    )
    end = F.when(is_legacy, _legacy_session_end()).otherwise(_closed_session_end())
    return _build_sessions_with_end(exploded, end, is_legacy, *extra_cols)


def split_at_midnight(sessions: DataFrame, period: Period | None = None) -> DataFrame:
    """Split each session into daily segments from its IN date through ``last_date``.

    Adds ``date_id``, ``effective_in``, ``effective_out`` and the segment duration, ``micros``.
    Empty segments are kept. Dates are generated per session to avoid a calendar range join.
    """
    first_date = to_date("in_time")
    last_date = F.col("last_date")
    if period is not None:
        first_date = F.greatest(first_date, F.lit(period.first))
        last_date = F.least(last_date, F.lit(period.last))
    clipped_bounds = {
        "effective_in": F.greatest("in_time", day_start("date_id")),
        "effective_out": F.least("out_time", day_end("date_id")),
    }
    return (
        sessions.withColumn("date_id", explode_date_range(first_date, last_date))
        .withColumns(clipped_bounds)
        .withColumn("micros", micros_between("effective_in", "effective_out"))
        .drop("last_date")
    )


def split_into_day_segments(
    sessions: DataFrame, period: Period | None = None
) -> DataFrame:
    """Split sessions into non-empty daily segments that sum to the session durations."""
    segments = split_at_midnight(
        sessions.withColumn("last_date", to_date("out_time")), period
    )
    return segments.filter(F.col("effective_in") < F.col("effective_out"))
