"""Data quality reports: issues in the swipe data and their impact on attendance metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.times import (
    to_date,
    day_end,
    micros_to_hours,
    micros_between,
    sum_micros,
)
from gatebook.operators.facts import compute_day_spans, span_micros
from gatebook.operators.keys import compute_key_stats, find_duplicate_keys
from gatebook.operators.people import STUDENT, TEACHER, build_roster
from gatebook.operators.sessions import (
    build_closed_and_legacy_sessions,
    split_at_midnight,
    split_into_day_segments,
    is_in,
    is_out,
    next_is_out,
    pair_swipes,
)
from gatebook.operators.skew import (
    compute_num_partitions,
    with_preceding_max,
    with_salt,
)
from gatebook.operators.validation import validate_events, filter_invalid
from gatebook.reports.datasets import read_event_sessions, read_paired_events
from gatebook.sources.inputs import read_input, read_people
from gatebook.sources.warehouse import STAR_SCHEMA, Warehouse


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbox events that fail the event table's validation, with the rejection reason."""
    return filter_invalid(validate_events(read_input(spark, data_dir, "event_inbox")))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event and badge IDs that would be duplicated if the inputs were inserted unvalidated."""
    feed = read_input(spark, data_dir, "roster_feed")
    checks = {
        "event_id": (
            "badge_events",
            read_input(spark, data_dir, "event_inbox"),
            "event_id",
        ),
        "student_badge": (
            "students",
            feed.filter(F.col("person_type") == STUDENT),
            "badge_id",
        ),
        "teacher_badge": (
            "teachers",
            feed.filter(F.col("person_type") == TEACHER),
            "badge_id",
        ),
    }
    violations = [
        find_duplicate_keys(
            read_input(spark, data_dir, table_name), incoming, key
        ).select(
            F.lit(check_name).alias("check_name"),
            F.col(key).cast("string").alias("key_value"),
            "stored_rows",
            "incoming_rows",
        )
        for check_name, (table_name, incoming, key) in checks.items()
    ]
    return reduce(DataFrame.union, violations)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the key and ID columns of the stored event, dimension and fact tables.

    All keys and IDs should be unique. Only the monthly fact's ``person_type`` key column may be null.
    """
    tables = Warehouse(spark, data_dir).stored()
    if not tables:
        raise FileNotFoundError(f"{data_dir} holds no Parquet table of the warehouse")
    audits = [
        compute_key_stats(tables[spec.name], key).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(", ".join(key)).alias("table_key"),
            "*",
        )
        for spec in STAR_SCHEMA
        for key in (spec.key, spec.id_column and (spec.id_column,))
        if key and spec.name in tables
    ]
    return reduce(DataFrame.union, audits)


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events stored under different IDs, such as those left by a load that ran twice.

    Nearly all events are unique, so map-side aggregation would hold a whole file in memory for no
    benefit. Repartition into small tasks first, salting hot keys to spread them across several.
    """
    dedup_keys = ["badge_id", "event_time", "event_type"]
    events = read_input(spark, data_dir, "badge_events")
    return (
        with_salt(events, ["badge_id", "event_time"], "event_id")
        .repartition(compute_num_partitions(events), *dedup_keys, "salt")
        .groupBy(*dedup_keys, "salt")
        .agg(
            F.min("event_id").alias("first_event_id"),
            F.count("*").alias("copies"),
            F.max("event_id").alias("last_event_id"),
        )
        .filter("copies > 1 OR salt IS NOT NULL")
        .groupBy(*dedup_keys)
        .agg(
            F.min("first_event_id").alias("first_event_id"),
            F.sum("copies").alias("copies"),
            F.max("last_event_id").alias("last_event_id"),
        )
        .filter("copies > 1")
        .select("first_event_id", *dedup_keys, "copies", "last_event_id")
    )


def unknown_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badges that have events but no dimension row, and so are missing from name-based reports."""
    roster = build_roster(*read_people(spark, data_dir))
    badge_stats = (
        read_input(spark, data_dir, "badge_events")
        .groupBy("badge_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(to_date("event_time")).alias("active_days"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return badge_stats.join(roster, "badge_id", "left_anti")


def misread_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correctable badge IDs: unknown IDs that match a known one after trimming and uppercasing.

    IDs that match multiple known badges are ambiguous and are excluded.
    """
    normalized_id = F.upper(F.trim("badge_id")).alias("spelling")
    known_badges = (
        build_roster(*read_people(spark, data_dir))
        .groupBy(normalized_id)
        .agg(
            F.min("badge_id").alias("known_badge_id"),
            F.max("badge_id").alias("last_fit"),
        )
        .filter("known_badge_id = last_fit")
    )
    events_by_badge = read_input(spark, data_dir, "badge_events").groupBy("badge_id")
    return (
        events_by_badge.agg(
            F.count("*").alias("event_count"), F.max("event_time").alias("last_seen")
        )
        .select("*", normalized_id)
        .join(known_badges, "spelling")
        .filter("badge_id <> known_badge_id")
        .select("badge_id", "known_badge_id", "event_count", "last_seen")
    )


def pairing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and unpaired, untyped and late-arriving events per badge.

    An event is late if another with a later event time was stored before it.
    """
    events = read_input(spark, data_dir, "badge_events")
    event_time = F.col("event_time")
    next_time = F.col("next_event_time")
    starts_session = is_in() & next_is_out()
    session_count = F.count_if(starts_session)
    in_count = F.count_if(is_in())
    out_count = F.count_if(is_out())
    is_overnight = to_date(next_time) > to_date(event_time)
    pairing_stats = (
        pair_swipes(events)
        .groupBy("badge_id")
        .agg(
            F.count("*").alias("event_count"),
            session_count.alias("sessions"),
            (in_count - session_count).alias("unpaired_ins"),
            (out_count - session_count).alias("unpaired_outs"),
            (F.count("*") - in_count - out_count).alias("untyped"),
            F.count_if(starts_session & (next_time == event_time)).alias(
                "empty_sessions"
            ),
            F.count_if(starts_session & is_overnight).alias("overnight_sessions"),
        )
    )
    late_counts = (
        with_preceding_max(
            events, ["badge_id"], ["event_id"], "event_time", "latest_stored"
        )
        .groupBy("badge_id")
        .agg(F.count_if(event_time < F.col("latest_stored")).alias("late_events"))
    )
    return pairing_stats.join(late_counts, "badge_id")


def _sum_hours(micros: Column | str) -> Column:
    return micros_to_hours(F.zeroifnull(F.sum(micros)))


def hours_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each badge's strict, closed, loose and span hours, to reconcile the fact tables."""
    micros_to_next = F.col("to_next")
    micros_to_midnight = micros_between("event_time", day_end("event_time"))
    paired = read_paired_events(spark, data_dir).withColumn(
        "to_next", F.when(is_in(), micros_between("event_time", "next_event_time"))
    )
    closed_micros = F.when(next_is_out(), micros_to_next).when(
        is_in(), micros_to_midnight
    )
    day_spans = compute_day_spans(
        paired,
        F.sum(F.when(next_is_out(), micros_to_next)).alias("strict"),
        sum_micros(closed_micros).alias("closed"),
        F.sum(micros_to_next).alias("loose"),
    )
    return day_spans.groupBy("badge_id").agg(
        _sum_hours("strict").alias("strict_hours"),
        _sum_hours("closed").alias("closed_hours"),
        _sum_hours("loose").alias("loose_hours"),
        _sum_hours(span_micros()).alias("span_hours"),
    )


def overnight_hours_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours missed by each date's initial load, to identify dates to reprocess.

    An end-of-day load misses sessions whose OUT event occurs at or after that midnight.
    """
    is_missed = F.col("out_time") >= day_end("date_id")
    return (
        split_into_day_segments(read_event_sessions(spark, data_dir))
        .groupBy("date_id")
        .agg(
            sum_micros("micros").alias("final"),
            sum_micros(F.when(is_missed, F.col("micros")).otherwise(0)).alias("missed"),
            # Sessions do not overlap, so a badge has at most one missed segment per date.
            F.count_if(is_missed).alias("badges_affected"),
        )
        .select(
            "date_id",
            micros_to_hours("final").alias("final_hours"),
            micros_to_hours(F.col("final") - F.col("missed")).alias("first_run_hours"),
            micros_to_hours("missed").alias("missed_hours"),
            "badges_affected",
        )
    )


def stays_by_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session counts and hours by midnights crossed, to size the reload lookback window."""
    nights = F.date_diff(to_date("out_time"), to_date("in_time")).alias("nights")
    return (
        read_event_sessions(spark, data_dir)
        .groupBy(nights)
        .agg(
            F.count("*").alias("sessions"),
            micros_to_hours(sum_micros("micros")).alias("total_hours"),
        )
    )


def legacy_weekly_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badge-days whose metrics differ between the legacy and corrected weekly rules.

    A rule's metrics are null if it produces no row for that badge and date.
    """
    segments = split_at_midnight(
        build_closed_and_legacy_sessions(read_paired_events(spark, data_dir))
    )
    agg_exprs = []
    for rule, matches_rule in (
        ("legacy", F.col("is_legacy")),
        ("corrected", ~F.col("is_legacy")),
    ):
        duration = F.when(matches_rule, F.col("micros"))
        agg_exprs.append(micros_to_hours(sum_micros(duration)).alias(f"{rule}_hours"))
        agg_exprs.append(F.sum((duration > 0).cast("long")).alias(f"{rule}_sessions"))
    return (
        segments.groupBy("badge_id", "date_id")
        .agg(*agg_exprs)
        .filter(
            "NOT (legacy_hours <=> corrected_hours AND legacy_sessions <=> corrected_sessions)"
        )
    )
