"""Incremental repair: find what new swipes change without re-pairing a badge's full history.

A new swipe can only create or invalidate sessions with its two adjacent swipes. Counting only the
badge's active dates (those with swipes), it therefore affects the fact from the previous date
through the next. Recomputing that range needs the swipes of one more active date on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.barriers import evaluate_once
from gatebook.functions.dates import explode_date_range
from gatebook.operators.sessions import SWIPE_COLUMNS, swipe_date
from gatebook.operators.sieve import sieve
from gatebook.operators.skew import find_hot_keys, salted_join

BADGE_DAY_KEY = ["badge_id", "date_id"]


def find_affected_days(badges: DataFrame, new_days: DataFrame) -> DataFrame:
    """Return the days to re-pair for ``new_days``, from each badge's sorted active ``dates``.

    The badge's fact may have changed from ``date_id`` through ``stale_until``, unless that is null.
    Each badge's arrays hold distinct dates, so they are bounded by the length of the calendar.
    """
    new_dates = new_days.groupBy("badge_id").agg(
        F.collect_set("date_id").alias("new_dates")
    )
    has_new = F.transform("dates", lambda day: F.array_contains("new_dates", day))
    days = (
        badges.join(new_dates, "badge_id")
        .select("badge_id", "dates", evaluate_once(has_new).alias("has_new"))
        .select("*", F.posexplode_outer("dates").alias("place", "date_id"))
    )
    index = F.col("place")

    def has_new_within(start: int, end: int) -> Column:
        return F.greatest(
            *(F.get("has_new", index + offset) for offset in range(start, end + 1))
        )

    day_before_next = F.when(
        has_new_within(0, 1), F.date_sub(F.get("dates", index + 1), 1)
    )
    stale_until = F.coalesce(
        day_before_next, F.when(has_new_within(-1, 0), F.col("date_id"))
    )
    return days.filter(has_new_within(-2, 2)).select(
        *BADGE_DAY_KEY, stale_until.alias("stale_until")
    )


def filter_swipes_by_days(events: DataFrame, badge_days: DataFrame) -> DataFrame:
    """Return the swipes on the given badge days."""
    dated_events = events.withColumn("date_id", swipe_date(events))
    candidates, _ = sieve(dated_events, badge_days, BADGE_DAY_KEY)
    hot_keys = find_hot_keys(dated_events, BADGE_DAY_KEY, "event_id")
    return salted_join(
        candidates, badge_days, BADGE_DAY_KEY, "event_id", busy=hot_keys
    ).select(*SWIPE_COLUMNS)


def prefilter_swipes_by_days(events: DataFrame, badge_days: DataFrame) -> DataFrame:
    """Filter swipes to ``badge_days`` without a shuffle. A few other whole badge days may remain."""
    candidates, _ = sieve(
        events.withColumn("date_id", swipe_date(events)), badge_days, BADGE_DAY_KEY
    )
    return candidates.select(*SWIPE_COLUMNS)


def get_stale_days(affected_days: DataFrame) -> DataFrame:
    """Expand the stale ranges from ``find_affected_days`` into badge days, with or without swipes."""
    return affected_days.select(
        "badge_id", explode_date_range("date_id", "stale_until").alias("date_id")
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, with ``old`` and ``new`` row structs, null where absent."""
    before = old_df.select(*key_cols, F.struct(*old_df.columns).alias("old"))
    after = new_df.select(*key_cols, F.struct(*old_df.columns).alias("new"))
    return before.join(after, list(key_cols), "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def split_upserts_and_deletes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``diff_by_key`` into rows to upsert and rows to delete."""
    is_deleted = F.col("new").isNull()
    return changes.filter(~is_deleted).select("new.*"), changes.filter(
        is_deleted
    ).select("old.*")
