"""Listings of sessions under each pairing rule, for tracing a figure back to its swipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.times import micros_to_hours
from gatebook.operators.facts import monthly_fact
from gatebook.operators.people import build_teacher_lookup, with_role
from gatebook.operators.sessions import (
    SWIPE_COLUMNS,
    build_closed_sessions,
    split_into_day_segments,
    session_hours,
)
from gatebook.operators.visits import compute_covered_hours
from gatebook.reports.datasets import (
    read_event_sessions,
    read_log_sessions,
    read_paired_events,
)
from gatebook.sources.inputs import read_input, read_input_with_origin


def next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored swipe with the time and type of the swipe that follows it on its badge."""
    paired = read_paired_events(spark, data_dir)
    return paired.select(*SWIPE_COLUMNS, "next_event_time", "next_event_type")


def sessions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete sessions behind the daily fact: INs that an OUT follows directly."""
    return read_event_sessions(spark, data_dir).select(
        "in_event_id",
        "out_event_id",
        "badge_id",
        "in_time",
        "out_time",
        session_hours(),
    )


def sessions_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions behind the monthly fact: each IN of the log, until whatever swipe is next."""
    return read_log_sessions(spark, data_dir).select(
        "in_event_id", "badge_id", "person_type", "in_time", "out_time", session_hours()
    )


def sessions_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions behind the weekly load: every IN, closed at midnight if it lacks its OUT."""
    return build_closed_sessions(read_paired_events(spark, data_dir)).select(
        "in_event_id",
        "badge_id",
        "in_time",
        F.col("out_time").alias("end_time"),
        "is_incomplete",
        session_hours(),
    )


def session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete sessions cut at midnight, showing which date each of their hours is credited to."""
    return split_into_day_segments(read_event_sessions(spark, data_dir)).select(
        "in_event_id",
        "date_id",
        "badge_id",
        "effective_in",
        "effective_out",
        micros_to_hours("micros").alias("hours"),
    )


def monthly_fact_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per badge and month from complete sessions only, so that lost OUTs inflate nothing.

    The person type comes from the teacher dimension: whoever is not in it is a student.
    """
    teachers = build_teacher_lookup(read_input(spark, data_dir, "teachers"))
    months = with_role(monthly_fact(read_event_sessions(spark, data_dir)), teachers)
    person_type = F.lower("role").alias("person_type")
    return months.select(
        "badge_id", "year", "month", person_type, "total_hours", "session_count"
    )


def visit_overlap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each badge's visit hours per date, as booked and with overlapping time counted once."""
    return compute_covered_hours(read_input_with_origin(spark, data_dir, "visits"))
