"""Tests for the attendance-hour rules, with one badge and hand-computed results per edge case."""

from datetime import date

import pytest

from gatebook.functions.dates import Period
from gatebook.operators.facts import (
    daily_fact,
    compute_day_spans,
    monthly_fact,
    build_span_fact,
    build_weekly_fact,
)
from gatebook.operators.sessions import (
    find_boundary_badges,
    build_loose_sessions,
    pair_swipes,
    get_period_and_boundary_swipes,
)
from tests.samples import parse_time, days, random_swipes, swipes
from tests.support import assert_same_rows, frame, to_sorted_rows

SWIPE_CASES = swipes(
    plain="01-05 09:00 IN, 01-05 17:00 OUT",
    twice="01-05 08:00 IN, 01-05 10:00 OUT, 01-05 11:00 IN, 01-05 15:30 OUT",
    overnight="01-05 22:00 IN, 01-06 02:00 OUT",
    for_days="01-05 20:00 IN, 01-08 04:00 OUT",
    no_out="01-06 18:00 IN",
    in_again="01-05 09:00 IN, 01-08 10:00 IN, 01-08 12:00 OUT",
    to_midnight="01-05 21:00 IN, 01-06 00:00 OUT",
    no_in="01-06 09:00 OUT",
    instant="01-06 10:00 IN, 01-06 10:00 OUT",
    two_ins="01-06 09:00 IN, 01-06 10:00 IN, 01-06 11:00 OUT",
    untyped="01-06 09:00 IN, 01-06 10:00, 01-06 12:00 OUT",
)


def day(badge, hours, session_count, first_in, last_out, avg_hours):
    return (
        badge,
        parse_time(first_in).date(),
        float(hours),
        session_count,
        parse_time(first_in),
        parse_time(last_out),
        avg_hours,
    )


COMMON_EXPECTED_ROWS = [
    day("plain", 8, 1, "01-05 09:00", "01-05 17:00", 8.0),
    day("twice", 6.5, 2, "01-05 08:00", "01-05 15:30", 3.25),
    day("overnight", 2, 1, "01-05 22:00", "01-06 00:00", 2.0),
    day("overnight", 2, 1, "01-06 00:00", "01-06 02:00", 2.0),
    day("for_days", 4, 1, "01-05 20:00", "01-06 00:00", 4.0),
    day("for_days", 24, 1, "01-06 00:00", "01-07 00:00", 24.0),
    day("for_days", 24, 1, "01-07 00:00", "01-08 00:00", 24.0),
    day("for_days", 4, 1, "01-08 00:00", "01-08 04:00", 4.0),
    day("to_midnight", 3, 1, "01-05 21:00", "01-06 00:00", 3.0),
]
WEEKLY_RULES_EXPECTED_ROWS = [
    *COMMON_EXPECTED_ROWS,
    day("no_out", 6, 1, "01-06 18:00", "01-07 00:00", 6.0),
    day("in_again", 15, 1, "01-05 09:00", "01-06 00:00", 15.0),
    day("to_midnight", 0, 0, "01-06 00:00", "01-06 00:00", 0.0),
    day("instant", 0, 0, "01-06 10:00", "01-06 10:00", 0.0),
    day("two_ins", 16, 2, "01-06 09:00", "01-07 00:00", 8.0),
]


@pytest.fixture
def events(spark):
    return frame(spark, "badge_events", SWIPE_CASES)


def test_daily_rule_counts_only_complete_sessions(events):
    expected = [
        *COMMON_EXPECTED_ROWS,
        day("in_again", 2, 1, "01-08 10:00", "01-08 12:00", 2.0),
        day("two_ins", 1, 1, "01-06 10:00", "01-06 11:00", 1.0),
    ]
    assert_same_rows(daily_fact(pair_swipes(events)), expected)


def test_weekly_rule_closes_open_sessions_at_midnight(events):
    expected = [
        *WEEKLY_RULES_EXPECTED_ROWS,
        day("in_again", 2, 1, "01-08 10:00", "01-08 12:00", 2.0),
        day("untyped", 15, 1, "01-06 09:00", "01-07 00:00", 15.0),
    ]
    assert_same_rows(build_weekly_fact(pair_swipes(events)), expected)


def test_legacy_rule_allows_negative_hours_and_treats_null_event_type_as_out(events):
    expected = [
        *WEEKLY_RULES_EXPECTED_ROWS,
        day("in_again", 0, 0, "01-06 00:00", "01-06 00:00", 0.0),
        day("in_again", -24, 0, "01-07 00:00", "01-06 00:00", -24.0),
        day("in_again", -46, 1, "01-08 00:00", "01-08 12:00", -23.0),
        day("untyped", 1, 1, "01-06 09:00", "01-06 10:00", 1.0),
    ]
    assert_same_rows(build_weekly_fact(pair_swipes(events), legacy=True), expected)


def test_span_includes_breaks_and_requires_in_and_out_on_same_date(events):
    complete_spans = [
        ("plain", 5, 8.0),
        ("twice", 5, 7.5),
        ("in_again", 8, 2.0),
        ("instant", 6, 0.0),
    ]
    complete_spans += [("two_ins", 6, 2.0), ("untyped", 6, 3.0)]
    incomplete_days = {"overnight": (5, 6), "for_days": (5, 8), "to_midnight": (5, 6)}
    incomplete_days |= {"no_out": (6,), "in_again": (5,), "no_in": (6,)}
    expected = [
        (badge, 20260100 + day_of_month, hours)
        for badge, day_of_month, hours in complete_spans
    ]
    expected += [
        (badge, 20260100 + n, None)
        for badge, dates in incomplete_days.items()
        for n in dates
    ]
    fact = build_span_fact(compute_day_spans(events))
    assert_same_rows(fact.select("badge_id", "date_id", "total_hours"), expected)


def test_monthly_rule_closes_session_on_next_swipe_of_any_type(events):
    totals = {
        "plain": (8.0, 1),
        "twice": (6.5, 2),
        "overnight": (4.0, 1),
        "for_days": (56.0, 1),
        "in_again": (75.0, 2),
        "to_midnight": (3.0, 1),
        "instant": (0.0, 1),
        "two_ins": (2.0, 2),
        "untyped": (1.0, 1),
    }
    expected = [(badge, 2026, 1, *total) for badge, total in totals.items()]
    assert_same_rows(monthly_fact(build_loose_sessions(pair_swipes(events))), expected)


@pytest.mark.parametrize("legacy", [False, True])
def test_weekly_fact_from_period_and_boundary_swipes_matches_full_history(
    spark, legacy
):
    rows = random_swipes(
        5, 3000, days(date(2026, 2, 5), 12), [str(n) for n in range(300)]
    )
    events = frame(spark, "badge_events", rows)
    period = Period(date(2026, 2, 9), date(2026, 2, 11))
    filtered_events = get_period_and_boundary_swipes(
        events, period, None if legacy else find_boundary_badges(events, period)
    )
    assert filtered_events.count() < len(rows) / 2
    assert_same_rows(
        build_weekly_fact(pair_swipes(filtered_events), period, legacy),
        build_weekly_fact(pair_swipes(events), period, legacy),
    )


def test_boundary_badges_include_only_those_whose_sessions_may_cross_the_period(events):
    boundary_badges = find_boundary_badges(
        events, Period(date(2026, 1, 6), date(2026, 1, 6))
    )
    expected = ["for_days", "instant", "no_in", "no_out", "overnight", "to_midnight"]
    assert to_sorted_rows(boundary_badges) == [(badge,) for badge in expected]
