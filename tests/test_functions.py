"""Tests for timestamp, duration and calendar functions, checked against the standard library."""

from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatebook.functions.dates import Period, date_key, date_from_key, explode_date_range
from gatebook.functions.times import (
    MICROS_PER_HOUR,
    micros_to_hours,
    micros_between,
    hours_to_micros,
    parse_time,
    micros_to_rounded_hours,
    sum_micros,
)
from gatebook.operators.calendars import (
    build_date_range,
    build_dim_calendar,
    build_dim_date,
)
from tests.samples import MALFORMED_TIMESTAMPS
from tests.support import assert_same_rows

FOUR_YEARS = Period(date(2024, 1, 1), date(2027, 12, 31))
date_strategy = st.dates(date(2026, 1, 1), date(2026, 4, 1))
periods = st.builds(Period, date_strategy, date_strategy)


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid_timestamps = [
        "2024-02-29T23:59:59",
        "2025-03-09T02:30:00",
        "0001-01-01T00:00:00",
    ]
    df = spark.createDataFrame(
        [(text,) for text in valid_timestamps + MALFORMED_TIMESTAMPS], "text string"
    )
    expected = [(text, datetime.fromisoformat(text)) for text in valid_timestamps]
    expected += [(text, None) for text in MALFORMED_TIMESTAMPS]
    assert_same_rows(df.select("text", parse_time("text")), expected)


def test_durations_ignore_daylight_saving_and_preserve_sign(spark):
    start = F.lit("2026-03-08 02:30:00").cast("timestamp_ntz")
    end = F.lit("2026-03-08 04:30:00.000001").cast("timestamp_ntz")
    durations = spark.range(1).select(
        micros_between(start, end), micros_between(end, start)
    )
    assert tuple(durations.first()) == (
        2 * MICROS_PER_HOUR + 1,
        -2 * MICROS_PER_HOUR - 1,
    )


def test_sum_micros_is_exact_beyond_64_bits(spark):
    values = [2**62 + 1] * 5 + [-1_000_001, None]
    df = spark.createDataFrame([(value,) for value in values], "micros long")
    assert df.agg(sum_micros("micros")).first()[0] == 5 * (2**62 + 1) - 1_000_001
    assert df.filter("micros IS NULL").agg(sum_micros("micros")).first()[0] is None


def test_hours_are_rounded_half_up(spark):
    cases = [
        (17_999_999, 0.0),
        (18_000_000, 0.01),
        (3_618_000_000, 1.01),
        (9_630_000_000, 2.68),
    ]
    df = spark.createDataFrame(cases, "micros long, expected double")
    assert_same_rows(df.select("micros", micros_to_rounded_hours("micros")), cases)


def test_micros_to_hours_round_trips_for_durations_under_one_day(spark):
    durations = spark.range(0, 24 * MICROS_PER_HOUR, 999_983)
    assert durations.filter(
        hours_to_micros(micros_to_hours("id")) != F.col("id")
    ).isEmpty()


def test_date_dimension_matches_standard_library(spark):
    expected = [
        (
            d,
            d.year,
            d.month,
            d.day,
            int(f"{d:%w}"),
            d.isocalendar().week,
            d.weekday() > 4,
            False,
        )
        for d in FOUR_YEARS.dates()
    ]
    assert_same_rows(build_dim_date(build_date_range(spark, FOUR_YEARS)), expected)


def test_calendar_dimension_matches_standard_library(spark):
    expected = [
        (int(f"{d:%Y%m%d}"), d, d.year, d.month, d.day, f"{d:%A}", int(d.weekday() > 4))
        for d in FOUR_YEARS.dates()
    ]
    assert_same_rows(build_dim_calendar(build_date_range(spark, FOUR_YEARS)), expected)


def test_integer_date_keys_round_trip(spark):
    dates = build_date_range(spark, FOUR_YEARS)
    assert_same_rows(dates.select(date_from_key(date_key("date_id"))), dates)


def test_reversed_date_range_is_empty(spark):
    reversed_range = explode_date_range(
        F.lit(date(2026, 1, 5)), F.lit(date(2026, 1, 1))
    )
    assert spark.range(1).select(reversed_range).isEmpty()


@settings(database=None)
@given(periods, st.lists(date_strategy))
def test_period_split_covers_each_date_once(period, starts):
    parts = period.split(starts)
    assert [day for part in parts for day in part.dates()] == period.dates()
    assert [part.first for part in parts] == sorted(
        {period.first, *starts} & set(period.dates())
    )


@settings(database=None)
@given(periods, periods)
def test_period_overlap_equals_date_intersection(left, right):
    assert set(left.overlap(right).dates()) == set(left.dates()) & set(right.dates())


def test_month_period_ends_on_last_day_of_month():
    assert Period.month(2024, 2).last == date(2024, 2, 29)
    assert Period.month(2025, 12).last == date(2025, 12, 31)
