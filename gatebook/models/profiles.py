"""Attendance profiles: clusters of badges with similar attendance patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.times import to_date, micros_to_hours, micros_of_day
from gatebook.operators.medians import compute_exact_medians
from gatebook.operators.sessions import session_micros
from gatebook.reports.datasets import read_event_sessions
from gatebook.sources.scratch import Scratch

FEATURE_COLUMNS = ["active_days", "arrival_hour", "stay_hours"]
SEED = 7


def badge_habits(sessions: DataFrame, min_days: int, scratch: Scratch) -> DataFrame:
    """Compute active days, median arrival and median stay for badges seen on ``min_days`` or more dates."""
    stays = scratch.save(
        sessions.select(
            "badge_id",
            "in_event_id",
            to_date("in_time").alias("date_id"),
            micros_of_day("in_time").alias("arrival"),
            session_micros().alias("stay"),
        )
    )
    active_days = stays.groupBy("badge_id").agg(
        F.count_distinct("date_id").alias("active_days")
    )
    medians = compute_exact_medians(
        stays, "badge_id", ["arrival", "stay"], "in_event_id"
    )
    return (
        active_days.filter(F.col("active_days") >= min_days)
        .join(medians, "badge_id")
        .select(
            "badge_id",
            "active_days",
            micros_to_hours("arrival").alias("arrival_hour"),
            micros_to_hours("stay").alias("stay_hours"),
        )
    )


def with_profile(features: DataFrame, profiles: int) -> DataFrame:
    """Add a ``profile`` using k-means on standardised features. Profile 0 attends least often."""
    if features.isEmpty():
        return features.withColumn("profile", F.lit(0))
    assembled = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw").transform(
        features
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=profiles, seed=SEED, maxIter=40, tol=0.01).fit(scaled)
    centroid_days = [centroid[0] for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_days)), key=centroid_days.__getitem__)
    profile = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(scaled).select(
        *features.columns, profile.cast("int").alias("profile")
    )


def attendance_profiles(
    spark: SparkSession, data_dir: str, profiles: int = 5, min_days: int = 5
) -> DataFrame:
    """Cluster regularly used badges by attendance frequency, arrival time and stay duration."""
    with Scratch(spark) as scratch:
        features = badge_habits(read_event_sessions(spark, data_dir), min_days, scratch)
        # The result reads the features lazily, so they must outlive the much larger saved sessions.
        features = Scratch(spark).save(features)
    return with_profile(features, profiles)
