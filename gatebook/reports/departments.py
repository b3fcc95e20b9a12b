"""Department attendance reports, computed from complete sessions in stored badge events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatebook.functions.dates import year_and_month
from gatebook.functions.times import micros_to_hours, sum_micros
from gatebook.operators.people import build_roster
from gatebook.operators.ranking import (
    DEFAULT_BOTTOM_N,
    DEFAULT_TOP_N,
    sum_by_badge,
    rank_sort_keys,
    sum_by_dimension,
)
from gatebook.reports.datasets import read_attendance_durations
from gatebook.sources.inputs import read_input, read_people


def _with_time_attended(
    spark: SparkSession, data_dir: str, people: DataFrame
) -> DataFrame:
    totals = sum_by_badge(read_attendance_durations(spark, data_dir))
    return people.join(totals, "badge_id", "left").withColumn(
        "micros", F.zeroifnull("micros")
    )


def department_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and active student counts, total hours and hours per student by department."""
    students = _with_time_attended(
        spark, data_dir, read_input(spark, data_dir, "students")
    )
    total_hours = micros_to_hours(sum_micros("micros"))
    return students.groupBy("department").agg(
        F.count("*").alias("student_count"),
        F.count_if(F.col("micros") > 0).alias("active_students"),
        total_hours.alias("total_hours"),
        (total_hours / F.count("*")).alias("hours_per_student"),
    )


def department_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's monthly student hours with the previous calendar month."""
    monthly_totals = sum_by_dimension(
        sum_by_badge(
            read_attendance_durations(spark, data_dir), *year_and_month("date_id")
        ),
        read_input(spark, data_dir, "students"),
        ["department", "year", "month"],
    )
    month_window = Window.partitionBy("department").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    return monthly_totals.select(
        "department",
        "year",
        "month",
        micros_to_hours("micros").alias("total_hours"),
        micros_to_hours(F.max("micros").over(month_window.rangeBetween(-1, -1))).alias(
            "previous_hours"
        ),
    ).withColumn("ratio", F.col("total_hours") / F.col("previous_hours"))


def department_performers(
    spark: SparkSession,
    data_dir: str,
    top: int = DEFAULT_TOP_N,
    lowest: int = DEFAULT_BOTTOM_N,
) -> DataFrame:
    """Return each department's top and bottom students and teachers by hours, including absentees.

    Spark applies the rank limit within each task first, which reduces large departments before
    the shuffle.
    """
    people = _with_time_attended(
        spark, data_dir, build_roster(*read_people(spark, data_dir))
    )
    group_cols = ["person_type", "department"]

    def rank_within_group(side: str, limit: int) -> DataFrame:
        sort_keys = rank_sort_keys("micros", ["badge_id"], lowest=side == "lowest")
        return people.select(
            *group_cols,
            F.lit(side).alias("side"),
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*sort_keys))
            .alias("place"),
            "badge_id",
            "name",
            micros_to_hours("micros").alias("total_hours"),
        ).filter(F.col("place") <= limit)

    return rank_within_group("top", top).union(rank_within_group("lowest", lowest))
