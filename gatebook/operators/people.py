"""Lookups that map badges to people and their roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.operators.keys import deduplicate_by_key

# Person types as stored in rosters and logs, and role labels as shown in reports.
STUDENT, TEACHER = "student", "teacher"
STUDENT_ROLE, TEACHER_ROLE = "Student", "Teacher"

# Placeholder people are assigned a department and study year based on their badge number.
DEPARTMENTS = ("Arts", "Business", "Engineering", "Law", "Medicine", "Science")
STUDY_YEARS = 4
# A well-formed badge id: a student or teacher prefix, then a number that fits in 64 bits.
BADGE_PATTERN = r"\A(BADGE|TEACHER)([0-9]{1,18})\z"


def deduplicate_by_badge(dimension: DataFrame) -> DataFrame:
    """Deduplicate a student or teacher dimension so that ``badge_id`` is a unique join key.

    If a badge is registered more than once, keep the row with the lowest id (the first column).
    """
    return deduplicate_by_key(dimension, ["badge_id"], dimension.columns[:1])


def build_roster(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Union both dimensions and add ``person_type``. An assistant may appear once per type."""
    student_rows = students.withColumnRenamed("student_id", "person_id")
    teacher_rows = teachers.withColumnRenamed("teacher_id", "person_id")
    return student_rows.withColumn("person_type", F.lit(STUDENT)).unionByName(
        teacher_rows.withColumn("person_type", F.lit(TEACHER)), allowMissingColumns=True
    )


def build_teacher_lookup(teachers: DataFrame) -> DataFrame:
    """Return one row per teacher badge with its ``role``, enough to distinguish the two roles."""
    return (
        teachers.select("badge_id").distinct().withColumn("role", F.lit(TEACHER_ROLE))
    )


def build_person_lookup(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Return one row per known badge with its ``role`` and details. Teacher rows take precedence."""
    is_student = F.col("person_type") == STUDENT
    roster = build_roster(students, teachers).withColumn("is_student", is_student)
    return deduplicate_by_key(roster, ["badge_id"], ["is_student", "person_id"]).select(
        "badge_id",
        F.when(F.col("is_student"), STUDENT_ROLE).otherwise(TEACHER_ROLE).alias("role"),
        "name",
        "department",
        "year_or_sem",
    )


def default_role_to_student(df: DataFrame) -> DataFrame:
    """Assign the student role to badges that are unmatched after a left join to a lookup."""
    return df.fillna({"role": STUDENT_ROLE})


def with_role(df: DataFrame, people: DataFrame) -> DataFrame:
    """Join the ``people`` lookup onto data that is already aggregated to a few rows per badge."""
    return default_role_to_student(df.join(people, "badge_id", "left"))


def build_placeholder_people(events: DataFrame) -> DataFrame:
    """Build a placeholder person for each well-formed badge in ``events``, based on its number."""
    badge = F.col("badge_id")
    number = F.col("person_number")
    is_student = badge.startswith("BADGE")
    role = F.when(is_student, STUDENT_ROLE).otherwise(TEACHER_ROLE)
    digits = F.regexp_extract(badge, BADGE_PATTERN, 2)
    valid_badges = (
        events.select("badge_id").distinct().filter(badge.rlike(BADGE_PATTERN))
    )
    return valid_badges.withColumn("person_number", digits.try_cast("long")).select(
        "badge_id",
        F.when(is_student, STUDENT).otherwise(TEACHER).alias("person_type"),
        "person_number",
        F.concat_ws("_", role, number).alias("name"),
        F.lit(list(DEPARTMENTS))[(number % len(DEPARTMENTS)).cast("int")].alias(
            "department"
        ),
        F.when(is_student, (number % STUDY_YEARS + 1).cast("string")).alias(
            "year_or_sem"
        ),
    )
