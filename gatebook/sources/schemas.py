"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


BADGE_EVENTS = schema(event_id=LONG, badge_id=TEXT, event_time=TIME, event_type=TEXT)
SWIPE_LOG = schema(
    event_id=LONG, badge_id=TEXT, person_type=TEXT, event_time=TEXT, event_type=TEXT
)
SWIPE_LINES = schema(line_id=LONG, file_name=TEXT, line=TEXT)
SWIPE_RECORD = schema(badge_id=TEXT, person_type=TEXT, event_time=TEXT, event_type=TEXT)
VISITS = schema(badge_id=TEXT, in_time=TIME, out_time=TIME)
STUDENTS = schema(
    student_id=LONG, badge_id=TEXT, name=TEXT, department=TEXT, year_or_sem=TEXT
)
TEACHERS = schema(teacher_id=LONG, badge_id=TEXT, name=TEXT, department=TEXT)
ROSTER_FEED = schema(
    row_id=LONG,
    person_type=TEXT,
    badge_id=TEXT,
    name=TEXT,
    department=TEXT,
    year_or_sem=TEXT,
)
HOLIDAYS = schema(date_id=DATE, holiday_name=TEXT)

INPUTS = {
    "badge_events": BADGE_EVENTS,
    "event_inbox": BADGE_EVENTS,
    "swipe_log": SWIPE_LOG,
    "swipe_lines": SWIPE_LINES,
    "visits": VISITS,
    "students": STUDENTS,
    "teachers": TEACHERS,
    "roster_feed": ROSTER_FEED,
    "holidays": HOLIDAYS,
}
