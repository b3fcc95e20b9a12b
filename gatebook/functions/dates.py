"""Date ranges and calendar attributes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatebook.functions.times import as_column


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``, empty if ``last`` precedes ``first``."""

    first: date
    last: date

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period in the format ``2026-01-01/2026-12-31``."""
        first, _, last = text.partition("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def spanning(cls, dates: Collection[date]) -> Period:
        """Return the shortest period covering ``dates``, or an empty period if there are none."""
        return cls(min(dates, default=date.max), max(dates, default=date.min))

    @classmethod
    def runs(cls, dates: Collection[date]) -> list[Period]:
        """Group ``dates`` into maximal periods of consecutive dates, in ascending order."""
        ordinals = {day.toordinal() for day in dates}
        start_dates = sorted(
            date.fromordinal(day) for day in ordinals if day - 1 not in ordinals
        )
        end_dates = sorted(
            date.fromordinal(day) for day in ordinals if day + 1 not in ordinals
        )
        return list(map(cls, start_dates, end_dates))

    @classmethod
    def week(cls, first: date) -> Period:
        """Return the seven-day period starting on ``first``."""
        return cls(first, first + timedelta(days=6))

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Return the period covering a calendar month."""
        next_month_start = date(year + month // 12, month % 12 + 1, 1)
        return cls(date(year, month, 1), next_month_start - timedelta(days=1))

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def first_sunday(self) -> date:
        """Return the first Sunday on or after the start of the period."""
        return self.first + timedelta(days=6 - self.first.weekday())

    def dates(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        return [self.first + timedelta(days=offset) for offset in range(len(self))]

    def split(self, start_dates: Collection[date]) -> list[Period]:
        """Split into consecutive periods, starting a new one at each in-range start date."""
        split_dates = sorted(
            {day for day in start_dates if self.first < day <= self.last}
        )
        end_dates = [*(day - timedelta(days=1) for day in split_dates), self.last]
        return list(map(Period, [self.first, *split_dates], end_dates)) if self else []

    def overlap(self, other: Period) -> Period:
        """Return the intersection of the two periods."""
        return Period(max(self.first, other.first), min(self.last, other.last))

    def contains(self, day: Column | str) -> Column:
        """Return whether a date column falls within the period."""
        return as_column(day).between(self.first, self.last)


def explode_date_range(first: Column | str, last: Column | str) -> Column:
    """Explode an inclusive date range to one row per date. An empty or null range gives no rows."""
    first, last = as_column(first), as_column(last)
    return F.explode(
        F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY")))
    )


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return day_of_week(day).isin(0, 6)


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def month_key(year: Column | str, month: Column | str) -> Column:
    """Convert a year and month to a yyyymm integer key."""
    return as_column(year) * 100 + as_column(month)


def date_from_key(key: Column | str) -> Column:
    """Convert a yyyymmdd integer key to a date."""
    key = as_column(key)
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def year_and_month(day: Column | str) -> list[Column]:
    """Return the ``year`` and ``month`` grouping columns for a date."""
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a trend chart axis label, with the month unpadded: ``2024-9``."""
    return F.concat_ws("-", year, month)
