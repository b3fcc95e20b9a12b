"""Stay duration imputation for an IN without an OUT, as a better estimate than ending at midnight.

The estimate is the badge's median stay for that part of the day. If the badge has too few such
sessions, it falls back to the median across all badges for that hour, then to the overall median.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.times import MICROS_PER_MINUTE, to_date, micros_to_hours
from gatebook.operators.sessions import build_closed_sessions, session_micros
from gatebook.operators.skew import salted_join
from gatebook.reports.datasets import read_paired_events
from gatebook.sources.scratch import Scratch

HOURS_PER_DAY_PART = 4
MIN_OWN_SESSIONS = 2


def _with_time_of_day(sessions: DataFrame) -> DataFrame:
    hour = F.hour("in_time")
    return sessions.withColumns(
        {"hour": hour, "day_part": F.floor(hour / HOURS_PER_DAY_PART)}
    )


@dataclass(frozen=True)
class StayModel:
    """Median stay durations: ``own`` per badge and day part, ``common`` per hour and overall."""

    own: DataFrame
    common: DataFrame

    @classmethod
    def fit(cls, sessions: DataFrame) -> StayModel:
        """Fit the model on complete sessions."""
        # Bucket by whole minute so the median's input is bounded by the time range, not row count.
        minutes = F.rint(session_micros() / MICROS_PER_MINUTE)
        stays = _with_time_of_day(sessions).withColumn("minutes", minutes)
        median_hours = F.percentile("minutes", 0.5, F.col("count")) / 60
        badge_medians = (
            stays.groupBy("badge_id", "day_part", "minutes")
            .count()
            .groupBy("badge_id", "day_part")
            .agg(median_hours.alias("own_hours"), F.sum("count").alias("sessions"))
            .filter(F.col("sessions") >= MIN_OWN_SESSIONS)
        )
        hourly_rollup = stays.groupBy("hour", "minutes").count().rollup("hour")
        return cls(
            badge_medians.drop("sessions"),
            hourly_rollup.agg(median_hours.alias("common_hours")),
        )

    def predict(self, sessions: DataFrame) -> DataFrame:
        """Add ``estimated_hours`` to rows with ``in_event_id``, ``badge_id`` and ``in_time``."""
        overall_median = self.common.agg(
            F.max(F.when(F.isnull("hour"), F.col("common_hours")))
        ).scalar()
        estimate = F.coalesce("own_hours", "common_hours", overall_median, F.lit(0.0))
        features = _with_time_of_day(sessions)
        joined = salted_join(
            features, self.own, ["badge_id", "day_part"], "in_event_id", "left"
        )
        # The common medians have at most 25 rows, so they are safe to broadcast.
        return joined.join(F.broadcast(self.common), "hour", "left").select(
            *sessions.columns, estimate.alias("estimated_hours")
        )


def missing_out_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 5, 1)
) -> DataFrame:
    """Estimate the stay of every IN without an OUT, from the sessions that ended before ``cutoff``.

    All INs on or after ``cutoff`` are also estimated, alongside ``actual_hours``, for evaluation.
    """
    sessions = Scratch(spark).save(
        build_closed_sessions(read_paired_events(spark, data_dir)).drop("last_date")
    )
    is_complete = ~F.col("is_incomplete")
    model = StayModel.fit(sessions.filter(is_complete & (to_date("out_time") < cutoff)))
    to_predict = sessions.filter(~is_complete | (to_date("in_time") >= cutoff))
    actual_hours = F.when(is_complete, micros_to_hours(session_micros())).alias(
        "actual_hours"
    )
    return model.predict(
        to_predict.select("in_event_id", "badge_id", "in_time", actual_hours)
    )
