"""Compact bitmap index of swipe dates, keyed by badge and month.

Bit ``n`` of a mask represents day ``n + 1``. ``days`` marks dates with a swipe, ``ends_inside``
those whose last swipe may be an IN, and ``begins_inside`` those whose first may be an OUT.
Multiple rows for the same badge and month are combined with bitwise OR.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.dates import Period
from gatebook.functions.times import minute_of_day
from gatebook.operators.sessions import is_in, is_out, swipe_date

BITMASK_COLUMNS = ("days", "ends_inside", "begins_inside")
MONTH_BITS = 31


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def folded(index: DataFrame) -> DataFrame:
    """Compact the index to one row per badge and month by merging masks with bitwise OR."""
    return index.groupBy("badge_id", "month").agg(
        *(F.bit_or(mask).alias(mask) for mask in BITMASK_COLUMNS)
    )


def build_swipe_index(events: DataFrame) -> DataFrame:
    """Build the index for ``events``. Ties within a minute conservatively flag the date.

    The minute is doubled to pack its flag into the lowest bit, which keeps shuffled rows narrow.
    """
    shifted_minute = 2 * minute_of_day("event_time")
    day_bit = _bit_mask(F.dayofmonth("date_id") - 1)
    packed_last = F.max(F.when(is_in(), 1).otherwise(0) + shifted_minute)
    packed_first = F.max(F.when(is_out(), 1).otherwise(0) - shifted_minute)
    daily_flags = events.groupBy("badge_id", swipe_date(events).alias("date_id")).agg(
        F.lit(True).alias("days"),
        (packed_last % 2 != 0).alias("ends_inside"),
        (packed_first % 2 != 0).alias("begins_inside"),
    )
    masks = (
        F.when(F.col(mask), day_bit).otherwise(0).alias(mask)
        for mask in BITMASK_COLUMNS
    )
    return folded(
        daily_flags.select(
            "badge_id", *masks, F.trunc("date_id", "month").alias("month")
        )
    )


def _get_monthly_masks(index: DataFrame, badges: DataFrame) -> DataFrame:
    return folded(
        index.join(badges.select("badge_id").distinct(), "badge_id", "left_semi")
    )


def _mask_to_dates(month: Column, day_mask: Column) -> Column:
    day_offsets = F.filter(
        F.lit(list(range(MONTH_BITS))), lambda offset: F.getbit(day_mask, offset) == 1
    )
    return F.transform(day_offsets, lambda offset: F.date_add(month, offset))


def get_badge_days(index: DataFrame, badges: DataFrame) -> DataFrame:
    """Return one row per given badge and ``date_id`` on which it has a swipe."""
    dates = _mask_to_dates(F.col("month"), F.col("days"))
    return _get_monthly_masks(index, badges).select(
        "badge_id", F.explode(dates).alias("date_id")
    )


def get_swipe_dates_per_badge(index: DataFrame, badges: DataFrame) -> DataFrame:
    """Return one row per given badge with a sorted array of its swipe ``dates``."""
    months = F.sort_array(F.collect_list(F.struct("month", "days"))).alias("months")
    dates = F.flatten(
        F.transform("months", lambda entry: _mask_to_dates(entry.month, entry.days))
    )
    masks_by_badge = _get_monthly_masks(index, badges).groupBy("badge_id").agg(months)
    return masks_by_badge.select("badge_id", dates.alias("dates"))


def _boundary_dates(day: date) -> Column:
    """Return a badge's nearest swipe dates before and on or after ``day``, if a session may span them.

    The date is doubled to pack its flag into the lowest bit, which avoids a sort-based aggregate.
    """
    days_elapsed = F.least(
        F.greatest(F.date_diff(F.lit(day), "month"), F.lit(0)), F.lit(MONTH_BITS)
    )
    earlier_mask = F.col("days") % _bit_mask(days_elapsed)
    later_mask = F.col("days") - earlier_mask
    last_bit = F.length(F.bin(earlier_mask)) - 1
    first_bit = F.bit_count(later_mask.bitwiseAND(-later_mask) - 1)
    month_start = F.unix_date("month")
    packed_before = F.max(
        F.when(
            earlier_mask > 0,
            2 * (month_start + last_bit) + F.getbit("ends_inside", last_bit),
        )
    )
    packed_after = F.max(
        F.when(
            later_mask > 0,
            -2 * (month_start + first_bit) + F.getbit("begins_inside", first_bit),
        )
    )
    dates = map(
        F.date_from_unix_date,
        (F.shiftright(packed_before, 1), -F.shiftright(packed_after, 1)),
    )
    return F.when(
        packed_before.bitwiseAND(packed_after) % 2 != 0, F.array(*dates)
    ).otherwise(F.array())


def find_boundary_days(index: DataFrame, period: Period) -> DataFrame:
    """Return the badge days outside ``period`` where a session overlapping it may start or end."""
    boundary_dates = F.array_union(
        _boundary_dates(period.first), _boundary_dates(period.last + timedelta(days=1))
    )
    dates_by_badge = index.groupBy("badge_id").agg(boundary_dates.alias("dates"))
    return dates_by_badge.select(
        "badge_id", F.explode("dates").alias("date_id")
    ).filter(~period.contains("date_id"))
