"""Tests for grouping badges that swipe together, checked against a brute-force reference."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from gatebook.operators.companions import find_companion_groups
from gatebook.operators.components import connected_components
from gatebook.sources.scratch import Scratch
from tests.samples import parse_time
from tests.support import assert_same_rows, frame


def make_stay(badge, day, seconds, micros=0):
    start = parse_time("01-05 08:00") + timedelta(
        days=day, seconds=seconds, microseconds=micros
    )
    return str(badge), start, start + timedelta(hours=1)


def find_reachable_nodes(start, neighbours):
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbours[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def brute_force_groups(stays):
    intervals = defaultdict(set)
    for badge, start, end in stays:
        intervals[badge].add((start.replace(microsecond=0), end.replace(microsecond=0)))
    neighbours = defaultdict(set)
    for left, right in combinations(intervals, 2):
        if len({start.date() for start, _ in intervals[left] & intervals[right]}) >= 3:
            neighbours[left].add(right)
            neighbours[right].add(left)
    groups = {badge: find_reachable_nodes(badge, neighbours) for badge in neighbours}
    return [
        (badge, min(group), len(group), len(neighbours[badge]))
        for badge, group in groups.items()
    ]


def few_friends():
    chain = [
        make_stay(edge + end, day, edge)
        for edge in range(5)
        for end in (0, 1)
        for day in range(3)
    ]
    same_second = [
        make_stay(f"s{n}", day, 50, n * 999_999) for n in (0, 1) for day in range(3)
    ]
    next_second = [
        make_stay(f"n{n}", day, 60, n + 999_999) for n in (0, 1) for day in range(3)
    ]
    two_dates = [
        make_stay(f"t{n}", day % 2, 70 + day) for n in (0, 1) for day in range(6)
    ]
    duplicates = [make_stay("twice", day, 80) for day in range(3)] * 2
    return chain + same_second + next_second + two_dates + duplicates


def shifting_crowds():
    rng = random.Random(4)
    stays = [
        make_stay(b, day, rng.randrange(2))
        for b in range(70)
        for day in rng.sample(range(5), 4)
    ]
    return stays + [
        make_stay(b, day, 9 + rng.randrange(25))
        for b in range(90)
        for day in range(3, 7)
    ]


@pytest.mark.parametrize("scene", [few_friends, shifting_crowds])
def test_companion_groups_match_brute_force(spark, scene):
    expected = brute_force_groups(scene())
    assert expected
    assert_same_rows(find_companion_groups(frame(spark, "visits", scene())), expected)


def generate_half_attendance_stays(num_badges):
    rng = random.Random(num_badges)
    return [
        make_stay(b, day, 0)
        for day in range(12)
        for b in rng.sample(range(num_badges), num_badges // 2)
    ]


def test_partially_overlapping_badges_are_grouped_without_materializing_pairs(
    spark, monkeypatch
):
    row_counts, original_save = [], Scratch.save

    def save_and_count(scratch, df):
        saved_df = original_save(scratch, df)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_and_count)
    monkeypatch.setattr("gatebook.operators.crowds.COHORTS_PER_BLOCK", 100)
    monkeypatch.setattr("gatebook.operators.companions.LISTED_MOMENTS", 10)
    stays = generate_half_attendance_stays(600) + [
        make_stay("loan card", day, 0) for day in range(12)
    ]
    expected = brute_force_groups(stays)
    assert_same_rows(find_companion_groups(frame(spark, "visits", stays)), expected)
    assert max(row_counts) <= len(stays) < sum(row[-1] for row in expected) / 50


def test_large_group_with_identical_stays_is_counted_without_enumerating_pairs(spark):
    size = 50_000
    stays = spark.range(3 * size).selectExpr(
        f"string(id % {size}) AS badge_id",
        f"TIMESTAMP_NTZ '2026-01-05 08:00:00' + make_dt_interval(int(id div {size})) AS in_time",
        "in_time + INTERVAL 1 HOUR AS out_time",
    )
    groups = (
        find_companion_groups(stays)
        .groupBy("group_id", "group_size", "linked_badges")
        .count()
    )
    assert_same_rows(groups, [("0", size, size - 1, size)])


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    with Scratch(spark) as scratch:
        components = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        expected = [(node, 0) for node in chain] + [
            (node, 1000) for node in range(1000, 1101)
        ]
        assert_same_rows(components, expected)
