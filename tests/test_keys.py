"""Tests for ID validation and surrogate key generation."""

from collections import defaultdict

import pytest

from gatebook.operators.keys import (
    ConstraintViolation,
    validate_ids,
    with_surrogate_ids,
)
from gatebook.operators.sessions import build_complete_sessions, pair_swipes
from gatebook.operators.visits import visit_events
from tests.samples import parse_time, generate_edge_case_tables
from tests.support import assert_same_rows, frame, to_sorted_rows

VALID_ROWS = [
    (row_id, "A") for row_id in (-(2**63), -64, -1, 0, 1, 63, 64, 127, 2**63 - 1)
]


def test_validate_ids_accepts_unique_ids(spark):
    validate_ids(
        spark.createDataFrame(VALID_ROWS, "id long, badge string"), "id", ["badge"]
    )


@pytest.mark.parametrize(
    "fault", [(63, "B"), (-1, "A"), (None, "A"), (5, None), (1000, None)]
)
def test_validate_ids_rejects_duplicates_and_nulls(spark, fault):
    df = spark.createDataFrame([*VALID_ROWS, fault], "id long, badge string")
    with pytest.raises(ConstraintViolation, match="^1 rows"):
        validate_ids(df, "id", ["badge"])


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    rows_with_ids = to_sorted_rows(
        with_surrogate_ids(
            spark.range(20_000, numPartitions=3), "new", ["id"], after=2**40
        )
    )
    assert len({new_id for _, new_id in rows_with_ids if new_id > 2**40}) == 20_000
    repartitioned_df = with_surrogate_ids(
        spark.range(19_999, -1, -1, numPartitions=7), "new", ["id"], after=2**40
    )
    assert_same_rows(repartitioned_df, rows_with_ids)


def test_visit_event_ids_are_ordered_by_time_then_in_before_out(spark):
    events = visit_events(
        frame(spark, "visits", generate_edge_case_tables()["visits"]), after_id=99
    ).collect()
    assert len({event.event_id for event in events if event.event_id > 99}) == len(
        events
    )
    swipes_by_badge = defaultdict(list)
    for event in sorted(events, key=lambda event: event.event_id):
        swipes_by_badge[event.badge_id].append((event.event_time, event.event_type))
    assert all(swipes == sorted(swipes) for swipes in swipes_by_badge.values())


def test_non_overlapping_visits_round_trip_to_sessions(spark):
    visits = [
        ("A", parse_time("06-03 08:00"), parse_time("06-03 10:00")),
        ("A", parse_time("06-03 22:00"), parse_time("06-05 01:00")),
        ("B", parse_time("06-03 09:00"), parse_time("06-03 09:00")),
    ]
    sessions = build_complete_sessions(
        pair_swipes(visit_events(frame(spark, "visits", visits)))
    )
    assert_same_rows(sessions.select("badge_id", "in_time", "out_time"), visits)
