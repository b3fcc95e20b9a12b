"""Local timestamps and exact durations.

Swipes use wall-clock timestamps without a time zone (``timestamp_ntz``) and every day has 24 hours.
``timestampdiff`` and ``date_trunc`` would convert them via the session time zone and shift any
that fall in a daylight saving gap, so these helpers avoid both functions.

Durations are kept as integer microseconds until the last step. Sums and ties are therefore exact
and do not depend on how the rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# The only accepted timestamp format in text input: yyyy-MM-ddTHH:mm:ss, from year 1 onwards.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp string, returning null if the format, date or time is invalid."""
    text = as_column(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def day_start(timestamp: Column | str) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return to_date(timestamp).cast("timestamp_ntz")


def day_end(timestamp: Column | str) -> Column:
    """Return midnight at the start of the next day for a date or timestamp."""
    return F.date_add(to_date(timestamp), 1).cast("timestamp_ntz")


def at_hour(date: Column | str, hour: Column | str) -> Column:
    """Return the timestamp at the start of ``hour`` on ``date``."""
    return day_start(date) + as_column(hour) * F.expr("INTERVAL 1 HOUR")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    elapsed = as_column(end) - as_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def micros_of_day(timestamp: Column | str) -> Column:
    """Return the microseconds since midnight."""
    return micros_between(day_start(timestamp), timestamp)


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def to_whole_units(micros: Column | str, micros_per_unit: int) -> Column:
    """Convert microseconds to whole units using integer division."""
    return F.call_function("div", as_column(micros), F.lit(micros_per_unit))


def sum_micros(micros: Column | str) -> Column:
    """Sum durations to a decimal, since a 64-bit integer would overflow at 2.6 billion hours.

    Whole and fractional seconds are summed separately as integers, which is twice as fast as
    summing decimals. A plain ``sum`` is safe for the non-overlapping durations of a single badge.
    """
    seconds = F.sum(to_whole_units(micros, MICROS_PER_SECOND))
    remainder_micros = F.sum(as_column(micros) % MICROS_PER_SECOND)
    return seconds.cast("decimal(20,0)") * MICROS_PER_SECOND + remainder_micros


def micros_to_hours(micros: Column | str) -> Column:
    """Convert microseconds to hours without rounding."""
    return as_column(micros).cast("double") / float(MICROS_PER_HOUR)


def hours_to_micros(daily_hours: Column | str) -> Column:
    """Invert ``micros_to_hours``. Lossless for durations of up to one day, so ties stay exact."""
    return F.rint(as_column(daily_hours) * MICROS_PER_HOUR).cast("long")


def micros_to_rounded_hours(micros: Column | str) -> Column:
    """Convert a non-negative duration to hours, rounded half up to two decimal places."""
    hundredth_hour = MICROS_PER_HOUR // 100
    return (
        to_whole_units(as_column(micros) + hundredth_hour // 2, hundredth_hour) / 100.0
    )
