"""Approximate reports that merge fixed-size sketches across tasks instead of shuffling rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.times import to_date, micros_to_hours
from gatebook.operators.calendars import build_event_date_range
from gatebook.operators.people import build_person_lookup, default_role_to_student
from gatebook.operators.skew import find_hot_keys, salted_join
from gatebook.reports.datasets import read_event_sessions
from gatebook.sources.inputs import read_input, read_people

# 2**14 HyperLogLog registers: a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
TRAILING_DAYS = {"day_badges": 1, "week_badges": 7, "month_badges": 30}
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _approx_trailing_distinct(days: int) -> Column:
    merged_sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
    return F.hll_sketch_estimate(merged_sketch)


def approx_active_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active badges per date and over trailing 7-day and 30-day windows.

    Events are aggregated into one HyperLogLog sketch per date, then merged for the longer windows.
    """
    events = read_input(spark, data_dir, "badge_events")
    # Hash the badge ID because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("badge_id"), DISTINCT_PRECISION)
    daily_sketches = events.groupBy(to_date("event_time").alias("day")).agg(
        sketch.alias("sketch")
    )
    day_offsets = F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS.values()) - 1))
    estimates = (
        daily_sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("day", "age").alias("date_id"))
        .agg(
            *(
                _approx_trailing_distinct(days).alias(name)
                for name, days in TRAILING_DAYS.items()
            )
        )
    )
    return build_event_date_range(events).join(estimates, "date_id", "left").fillna(0)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per role and department."""
    sessions = read_event_sessions(spark, data_dir)
    people = build_person_lookup(*read_people(spark, data_dir))
    hot_keys = find_hot_keys(
        read_input(spark, data_dir, "badge_events"), ["badge_id"], "event_id"
    )
    enriched_sessions = salted_join(
        sessions, people, ["badge_id"], "in_event_id", "left", hot_keys
    )
    percentiles = F.percentile_approx(
        micros_to_hours("micros"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        default_role_to_student(enriched_sessions)
        .groupBy("role", "department")
        .agg(
            F.count("*").alias("session_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_badges(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: badges with more than ``share`` of all events, implausible for one person.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives. A second
    pass computes exact counts for those candidates only, avoiding a shuffle with one row per badge.
    """
    badges = read_input(spark, data_dir, "badge_events").select("badge_id")
    candidates = badges.freqItems(["badge_id"], share / 2)
    candidates = candidates.select(F.explode(candidates[0]).alias("suspect"))
    counts = (
        badges.join(
            F.broadcast(candidates), F.col("badge_id") == F.col("suspect"), "left_semi"
        )
        .groupBy("badge_id")
        .agg(F.count("*").alias("estimated_events"))
        .withColumn("total_events", badges.agg(F.count("*")).scalar())
    )
    return counts.filter(F.col("estimated_events") > share * F.col("total_events"))
