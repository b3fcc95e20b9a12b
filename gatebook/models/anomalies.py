"""Anomaly detection for daily badge usage.

Each badge's baseline is the median of a daily measure, and its spread is the median absolute
deviation (MAD). Both are robust to the outliers being detected. There is one row per badge and
date, so each window partition is bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatebook.functions.times import micros_to_hours, micros_of_day
from gatebook.operators.facts import compute_day_spans, span_micros
from gatebook.operators.skew import compute_num_partitions, with_lead
from gatebook.sources.inputs import read_input

# Converts a median absolute deviation to a standard deviation for normally distributed values.
MAD_SCALE_FACTOR = 1.4826
# Minimum spread per measure, so that very regular badges are not flagged for minor deviations.
MIN_SPREAD = {"arrival_hour": 0.5, "span_hours": 1.5, "swipes": 1.5}


def badge_days(events: DataFrame) -> DataFrame:
    """Compute the first IN hour, hours until the last OUT and swipe count per badge and date.

    Duplicate swipes count once, since a repeated load does not reflect badge usage. They are
    detected as adjacent rows in sorted slices, and the partition count scales with the number of
    swipes to limit memory per task.
    """
    num_partitions = compute_num_partitions(events)
    order_cols = ["event_time", "event_type", "event_id"]
    swipes = with_lead(
        events, ["badge_id"], order_cols, order_cols, "slice", num_partitions
    ).filter(
        "next_event_id IS NULL"
        " OR NOT (next_event_time <=> event_time AND next_event_type <=> event_type)"
    )
    partial_spans = compute_day_spans(
        swipes, F.count("*").alias("swipes"), within=["slice"]
    )
    days = (
        partial_spans.repartition(num_partitions, "badge_id")
        .groupBy("badge_id", "full_date")
        .agg(
            F.min("first_in_time").alias("first_in_time"),
            F.max("last_out_time").alias("last_out_time"),
            F.sum("swipes").alias("swipes"),
        )
    )
    return days.select(
        "badge_id",
        F.col("full_date").alias("date_id"),
        micros_to_hours(micros_of_day("first_in_time")).alias("arrival_hour"),
        F.when(span_micros() >= 0, micros_to_hours(span_micros())).alias("span_hours"),
        "swipes",
    )


def _deviation_from_baseline(measure: str) -> Column:
    """Return the absolute deviation from the baseline. Arrival hours wrap around midnight."""
    deviation = F.abs(F.col(measure) - F.col(f"usual_{measure}"))
    return (
        F.least(deviation, 24 - deviation) if measure == "arrival_hour" else deviation
    )


def _score_measure(measure: str) -> Column:
    spread = F.greatest(
        F.col(f"spread_{measure}") * MAD_SCALE_FACTOR, F.lit(MIN_SPREAD[measure])
    )
    return F.struct(
        (_deviation_from_baseline(measure) / spread).alias("score"),
        F.lit(measure).alias("measure"),
        F.col(measure).cast("double").alias("observed"),
        F.col(f"usual_{measure}").alias("usual"),
    )


def detect_anomalous_days(
    days: DataFrame, min_score: float, min_days: int
) -> DataFrame:
    """Return the ``badge_days`` rows where a measure's robust z-score is at least ``min_score``."""
    badge_window = Window.partitionBy("badge_id")
    baselines = {
        f"usual_{name}": F.percentile(name, 0.5).over(badge_window)
        for name in MIN_SPREAD
    }
    spreads = {
        f"spread_{name}": F.percentile(_deviation_from_baseline(name), 0.5).over(
            badge_window
        )
        for name in MIN_SPREAD
    }
    return (
        days.withColumns({**baselines, "days_seen": F.count("*").over(badge_window)})
        .withColumns(spreads)
        .withColumn("finding", F.greatest(*map(_score_measure, MIN_SPREAD)))
        .select("badge_id", "date_id", "finding.*", "days_seen")
        .filter((F.col("score") >= min_score) & (F.col("days_seen") >= min_days))
    )


def unusual_badge_days(
    spark: SparkSession, data_dir: str, min_score: float = 4.0, min_days: int = 10
) -> DataFrame:
    """Flag days whose arrival, duration or swipe count may indicate a lost or shared badge.

    Each row reports the most anomalous ``measure``, with its ``observed`` and ``usual`` values.
    Badges seen on fewer than ``min_days`` dates have no reliable baseline and are excluded.
    """
    days = badge_days(read_input(spark, data_dir, "badge_events"))
    return detect_anomalous_days(days, min_score, min_days)
