"""Top-N and bottom-N attendance rankings from the swipe log.

Only people with at least one swipe are ranked; ``department_performers`` also includes absentees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import Period
from gatebook.operators.people import STUDENT, TEACHER, deduplicate_by_badge
from gatebook.operators.ranking import (
    DEFAULT_BOTTOM_N,
    DEFAULT_TOP_N,
    sum_by_badge,
    rank_people,
    rank_top_n,
)
from gatebook.reports.datasets import (
    read_log_monthly_fact,
    read_log_spans,
    filter_by_dimension,
)
from gatebook.sources.inputs import read_input

# Output column aliases for each dimension.
COLUMN_ALIASES = {
    "students": {"name": "student_name"},
    "teachers": {"name": "teacher_name", "department": "subject"},
}
DIMENSIONS = {STUDENT: "students", TEACHER: "teachers"}


def _rank_by_span_hours(
    spark: SparkSession,
    data_dir: str,
    table: str,
    labels: Sequence[str],
    places: int,
    lowest: bool = False,
    period: Period | None = None,
) -> DataFrame:
    people = read_input(spark, data_dir, table)
    totals = filter_by_dimension(
        sum_by_badge(read_log_spans(spark, data_dir, period)), people
    )
    return rank_people(totals, people, labels, places, lowest).withColumnsRenamed(
        COLUMN_ALIASES[table]
    )


def top_students(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the students with the most span hours. Students with the same name are combined."""
    return _rank_by_span_hours(spark, data_dir, "students", ["name"], places)


def top_students_by_badge(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the students with the most span hours, grouped by badge to keep shared names separate."""
    return _rank_by_span_hours(
        spark, data_dir, "students", ["badge_id", "name", "department"], places
    )


def top_students_department(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the students with the most span hours, grouped by name and department."""
    return _rank_by_span_hours(
        spark, data_dir, "students", ["name", "department"], places
    )


def lowest_students(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_BOTTOM_N
) -> DataFrame:
    """Return the students with the fewest span hours. Those with no measurable span rank first."""
    return _rank_by_span_hours(
        spark, data_dir, "students", ["name", "department"], places, lowest=True
    )


def top_teachers(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the teachers with the most span hours, grouped by name and subject."""
    return _rank_by_span_hours(
        spark, data_dir, "teachers", ["name", "department"], places
    )


def lowest_teachers(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_BOTTOM_N
) -> DataFrame:
    """Return the teachers with the fewest span hours. Those with no measurable span rank first."""
    return _rank_by_span_hours(
        spark, data_dir, "teachers", ["name", "department"], places, lowest=True
    )


def top_teachers_in_month(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    month: int = 9,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the teachers with the most span hours in the given month, grouped by name."""
    period = Period.month(year, month)
    return _rank_by_span_hours(
        spark, data_dir, "teachers", ["name"], places, period=period
    )


def top_student_months(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the highest monthly totals for badges logged as students. A badge may rank repeatedly."""
    monthly_totals = read_log_monthly_fact(spark, data_dir).filter(
        F.col("person_type") == STUDENT
    )
    tiebreakers = ["badge_id", "year", "month"]
    return rank_top_n(
        monthly_totals.select(*tiebreakers, "total_hours"),
        "total_hours",
        tiebreakers,
        places,
    )


def _rank_named_months(
    spark: SparkSession,
    data_dir: str,
    person_type: str,
    year: int,
    places: int,
    lowest: bool = False,
) -> DataFrame:
    people = read_input(spark, data_dir, DIMENSIONS[person_type])
    monthly_totals = (
        filter_by_dimension(read_log_monthly_fact(spark, data_dir), people)
        .filter((F.col("person_type") == person_type) & (F.col("year") == year))
        .join(deduplicate_by_badge(people), "badge_id")
        .select(
            "name",
            F.col("department").alias("subject"),
            "badge_id",
            "month",
            "total_hours",
        )
    )
    return rank_top_n(
        monthly_totals, "total_hours", ["badge_id", "month"], places, lowest
    )


def top_student_months_named(
    spark: SparkSession, data_dir: str, year: int = 2025, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the highest monthly totals for registered students in ``year``, with their names."""
    return _rank_named_months(spark, data_dir, STUDENT, year, places).drop("subject")


def top_teacher_months_named(
    spark: SparkSession, data_dir: str, year: int = 2025, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the highest monthly totals for registered teachers in ``year``, with their names."""
    return _rank_named_months(spark, data_dir, TEACHER, year, places).drop("subject")


def lowest_teacher_months(
    spark: SparkSession, data_dir: str, year: int = 2025, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the lowest monthly totals for registered teachers in ``year``, with name and subject."""
    return _rank_named_months(spark, data_dir, TEACHER, year, places, lowest=True)
