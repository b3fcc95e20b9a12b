"""Warehouse table definitions and access to the directory that stores them."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatebook.sources import schemas
from gatebook.sources.folders import Folder, validate_folder_name
from gatebook.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIME,
    schema,
)
from gatebook.sources.scratch import Scratch
from gatebook.sources.table import Table, TableSpec

log = logging.getLogger(__name__)

# Run ID that tracks the deliveries appended to the event table, with one step per delivery.
APPENDED_DELIVERIES = "appended_deliveries"

STUDENTS = TableSpec(
    "students", schemas.STUDENTS, key=("badge_id",), id_column="student_id"
)
TEACHERS = TableSpec(
    "teachers", schemas.TEACHERS, key=("badge_id",), id_column="teacher_id"
)
HOLIDAYS = TableSpec("holidays", schemas.HOLIDAYS, key=("date_id",))
DIM_DATE = TableSpec(
    "dim_date",
    schema(
        date_id=DATE,
        year=INT,
        month=INT,
        day=INT,
        day_of_week=INT,
        week_of_year=INT,
        is_weekend=BOOLEAN,
        is_holiday=BOOLEAN,
    ),
    key=("date_id",),
)
DIM_CALENDAR = TableSpec(
    "dim_calendar",
    schema(
        date_id=INT,
        full_date=DATE,
        year=INT,
        month=INT,
        day=INT,
        day_name=TEXT,
        is_weekend=INT,
    ),
    key=("date_id",),
)
EVENTS = TableSpec(
    "badge_events",
    schema(schemas.BADGE_EVENTS, delivery=TEXT, event_date=DATE),
    key=("event_id",),
    partition="event_date",
)

_DAY_MEASURES = {
    "total_hours": DOUBLE,
    "total_sessions": LONG,
    "first_in_time": TIME,
    "last_out_time": TIME,
    "avg_session_hours": DOUBLE,
}
DAILY_FACT = TableSpec(
    "fact_attendance_daily",
    schema(badge_id=TEXT, date_id=DATE, **_DAY_MEASURES),
    key=("badge_id", "date_id"),
    partition="date_id",
)
SPAN_FACT = TableSpec(
    "fact_attendance_span",
    schema(badge_id=TEXT, date_id=INT, **_DAY_MEASURES, month_id=INT),
    key=("badge_id", "date_id"),
    partition="month_id",
)
MONTHLY_FACT = TableSpec(
    "fact_attendance_monthly",
    schema(
        badge_id=TEXT,
        person_type=TEXT,
        year=INT,
        month=INT,
        total_hours=DOUBLE,
        session_count=LONG,
        fact_id=LONG,
        month_id=INT,
    ),
    key=("badge_id", "person_type", "year", "month"),
    partition="month_id",
    id_column="fact_id",
)
STAR_SCHEMA = (
    EVENTS,
    STUDENTS,
    TEACHERS,
    HOLIDAYS,
    DIM_DATE,
    DIM_CALENDAR,
    DAILY_FACT,
    SPAN_FACT,
    MONTHLY_FACT,
)
# Additional view names for querying tables from SQL.
VIEW_ALIASES = {
    EVENTS.name: "src_badge_events",
    STUDENTS.name: "dim_students",
    TEACHERS.name: "dim_teachers",
}


class Warehouse:
    """A warehouse stored at ``root``, or in temporary scratch space if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root) if root else Scratch(spark)

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if it does not exist."""
        return Table.open(self.folder, spec)

    def stored(self) -> dict[str, DataFrame]:
        """Return the existing star schema tables by name, without creating missing ones."""
        tables = (Table(self.folder, spec) for spec in STAR_SCHEMA)
        return {
            table.spec.name: table.read() for table in tables if table.folder.exists()
        }

    def create_views(self) -> None:
        """Register the current contents of each existing table as a temp view for ``spark.sql``."""
        tables = self.stored()
        for entry in self.folder.names():
            name, _, extension = entry.partition(".")
            if (
                extension == "parquet"
                and name not in tables
                and (self.folder / entry).any_name()
            ):
                tables[name] = self.spark.read.parquet((self.folder / entry).path)
        for name, df in tables.items():
            for view_name in {name, VIEW_ALIASES.get(name, name)}:
                df.createOrReplaceTempView(view_name)

    def once(self, run_id: str | None, step: str, action: Callable[[], object]) -> None:
        """Run a step unless a previous attempt with the same ``run_id`` completed it.

        Interrupted steps are rerun, so ``action`` must be idempotent. Without a ``run_id``,
        completion is not recorded.
        """
        if run_id is None:
            action()
        elif self.has_finished(run_id, step):
            log.info("Skipping %s, which run %s has finished", step, run_id)
        else:
            action()
            self.note_finished(run_id, step)

    def has_finished(self, run_id: str, step: str) -> bool:
        """Return whether ``step`` is marked as complete for the given run."""
        return (self._marks(run_id) / validate_folder_name(step)).exists()

    def finished_steps(self, run_id: str) -> set[str]:
        """Return the steps marked as complete for the given run."""
        return self._marks(run_id).names()

    def note_finished(self, run_id: str, step: str) -> None:
        """Mark ``step`` as complete for the given run."""
        (self._marks(run_id) / validate_folder_name(step)).create()

    def _marks(self, run_id: str) -> Folder:
        return self.folder / "finished_steps" / validate_folder_name(run_id)
