"""Datasets for the attendance charts: span hours from the swipe log, over time and by group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import month_label, year_and_month
from gatebook.functions.times import micros_to_hours, sum_micros
from gatebook.operators.calendars import build_report_calendar
from gatebook.operators.ranking import sum_by_badge, sum_by_dimension
from gatebook.operators.trends import (
    DEFAULT_TOP_NAMES,
    MONTH_KEY,
    get_monthly_totals_for_top_names,
    sum_by_role,
)
from gatebook.reports.datasets import read_log_spans, filter_by_dimension
from gatebook.sources.inputs import read_input


def _read_teacher_months(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the total duration per teacher badge and month, and the teacher dimension."""
    teachers = read_input(spark, data_dir, "teachers")
    monthly_totals = sum_by_badge(
        read_log_spans(spark, data_dir), *year_and_month("full_date")
    )
    return filter_by_dimension(monthly_totals, teachers), teachers


def _format_trend(totals: DataFrame, *series: Column) -> DataFrame:
    """Format monthly totals as chart points, sorted by month and then by series."""
    label = month_label(*MONTH_KEY).alias("month_label")
    points = totals.select(
        *MONTH_KEY, *series, label, micros_to_hours("micros").alias("total_hours")
    )
    return points.orderBy(*map(F.asc_nulls_last, points.columns[:-2]))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total hours per month across all badges."""
    spans_by_month = read_log_spans(spark, data_dir).groupBy(
        *year_and_month("full_date")
    )
    trend = _format_trend(spans_by_month.agg(sum_micros("micros").alias("micros")))
    return trend.withColumnRenamed("total_hours", "hours")


def subject_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly teacher hours, with one series per subject."""
    totals = sum_by_dimension(
        *_read_teacher_months(spark, data_dir), [*MONTH_KEY, "department"]
    )
    return _format_trend(totals, F.col("department").alias("subject"))


def teacher_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly teacher hours, with one series per name."""
    totals = sum_by_dimension(
        *_read_teacher_months(spark, data_dir), [*MONTH_KEY, "name"]
    )
    return _format_trend(totals, F.col("name").alias("teacher_name"))


def top_five_teacher_trend(
    spark: SparkSession, data_dir: str, names: int = DEFAULT_TOP_NAMES
) -> DataFrame:
    """Return monthly hours for only the top teachers by total hours, to keep the chart readable."""
    top_teacher_totals = get_monthly_totals_for_top_names(
        *_read_teacher_months(spark, data_dir), names
    )
    return _format_trend(top_teacher_totals, F.col("name").alias("teacher_name"))


def student_vs_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total hours by role. Badges not in the teacher dimension count as students."""
    teachers = read_input(spark, data_dir, "teachers")
    totals = sum_by_role(sum_by_badge(read_log_spans(spark, data_dir)), teachers)
    return totals.select(
        F.col("role").alias("person_type"),
        micros_to_hours("micros").alias("total_hours"),
    )


def subject_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teacher hours per subject, with each subject's share of total teacher hours."""
    teachers = read_input(spark, data_dir, "teachers")
    badge_totals = filter_by_dimension(
        sum_by_badge(read_log_spans(spark, data_dir)), teachers
    )
    totals = sum_by_dimension(badge_totals, teachers, ["department"])
    grand_total = totals.agg(F.sum("micros").cast("double")).scalar()
    return totals.select(
        F.col("department").alias("subject"),
        micros_to_hours("micros").alias("total_hours"),
        F.try_divide(F.col("micros").cast("double"), grand_total).alias("share"),
    )


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average hours per day of the week. The average excludes null spans."""
    daily_totals = (
        read_log_spans(spark, data_dir)
        .groupBy("full_date")
        .agg(
            F.count("*").alias("badges"),
            F.count("micros").alias("measured"),
            sum_micros("micros").alias("micros"),
        )
    )
    return (
        daily_totals.join(build_report_calendar(spark), "full_date")
        .groupBy("day_name")
        .agg(
            F.sum("badges").alias("badge_days"),
            F.sum("measured").alias("measured_days"),
            micros_to_hours(F.sum("micros")).alias("total_hours"),
        )
        .withColumn("avg_hours", F.try_divide("total_hours", "measured_days"))
    )
