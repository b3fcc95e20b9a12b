"""Load the student, teacher and date dimensions. Loads are insert-only: existing rows are kept."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.operators.calendars import (
    build_date_range,
    build_dim_date,
    build_report_calendar,
    get_warehouse_period,
)
from gatebook.operators.keys import deduplicate_by_key, get_max_id, with_surrogate_ids
from gatebook.operators.people import (
    STUDENT,
    TEACHER,
    deduplicate_by_badge,
    build_placeholder_people,
    build_roster,
)
from gatebook.operators.validation import validate_roster, filter_invalid, filter_valid
from gatebook.plans.deliveries import (
    resolve_delivery_name,
    quarantine,
    quarantine_table_spec,
)
from gatebook.session import run_together
from gatebook.sources import schemas
from gatebook.sources.inputs import read_input, read_people
from gatebook.sources.warehouse import (
    DIM_CALENDAR,
    DIM_DATE,
    HOLIDAYS,
    STUDENTS,
    TEACHERS,
    Warehouse,
)

DIMENSIONS = {STUDENT: STUDENTS, TEACHER: TEACHERS}
QUARANTINED_ROSTER = quarantine_table_spec("roster", schemas.ROSTER_FEED)
QUARANTINED_PEOPLE = {
    person_type: quarantine_table_spec(spec.name, spec.schema)
    for person_type, spec in DIMENSIONS.items()
}


def store_dates(warehouse: Warehouse, holidays: DataFrame) -> None:
    """Insert any missing holidays and any missing dates of the warehouse period."""
    dates = build_date_range(warehouse.spark, get_warehouse_period(warehouse.spark))
    warehouse.table(HOLIDAYS).insert_absent(holidays)
    warehouse.table(DIM_DATE).insert_absent(build_dim_date(dates, holidays))


def store_calendar(warehouse: Warehouse) -> None:
    """Insert any missing dates of the reporting calendar."""
    warehouse.table(DIM_CALENDAR).insert_absent(build_report_calendar(warehouse.spark))


def _insert_with_new_ids(
    warehouse: Warehouse, person_type: str, people: DataFrame
) -> None:
    """Insert ``people`` (one row per badge) with new surrogate ids, skipping existing badges."""
    table = warehouse.table(DIMENSIONS[person_type])
    id_column = f"{person_type}_id"
    used_ids = table.read().select(id_column)
    quarantine_table = warehouse.table(QUARANTINED_PEOPLE[person_type])
    if not quarantine_table.is_new():
        used_ids = used_ids.union(quarantine_table.read().select(id_column))
    max_id = get_max_id(used_ids, id_column)
    table.insert_absent(with_surrogate_ids(people, id_column, ["badge_id"], max_id))


def _import_dimension(
    warehouse: Warehouse, person_type: str, dimension: DataFrame
) -> None:
    table = warehouse.table(DIMENSIONS[person_type])
    id_column = f"{person_type}_id"
    _quarantine_duplicates(warehouse, person_type, dimension)
    people = deduplicate_by_badge(dimension)
    if table.is_new():
        table.insert_absent(people)
        return
    table.insert_absent(people.join(table.read(), id_column, "left_anti"))
    _insert_with_new_ids(warehouse, person_type, people.drop(id_column))


def _quarantine_duplicates(
    warehouse: Warehouse, person_type: str, dimension: DataFrame
) -> None:
    """Quarantine all rows for each badge except the one with the lowest id."""
    id_column = f"{person_type}_id"
    min_ids = dimension.groupBy("badge_id").agg(F.min(id_column).alias(id_column))
    duplicates = dimension.join(min_ids, id_column, "left_anti")
    if not duplicates.isEmpty():
        rejected_rows = duplicates.withColumn("reason", F.lit("repeated_badge"))
        table = warehouse.table(QUARANTINED_PEOPLE[person_type])
        quarantine(table, rejected_rows, resolve_delivery_name(duplicates))


def store_people(
    warehouse: Warehouse, students: DataFrame, teachers: DataFrame
) -> None:
    """Import people from existing dimensions, skipping badges already in the warehouse.

    Source ids are preserved unless the warehouse has already assigned them to someone else.
    For duplicate badges, the row with the lowest id is kept and the others are quarantined.
    """
    run_together(
        warehouse.spark,
        partial(_import_dimension, warehouse, STUDENT, students),
        partial(_import_dimension, warehouse, TEACHER, teachers),
    )


def apply_roster_feed(
    warehouse: Warehouse, feed: DataFrame, delivery: str | None = None
) -> None:
    """Insert the feed's first valid row for each new badge, and quarantine the invalid rows."""
    validated_feed = validate_roster(feed)

    def quarantine_invalid_rows() -> None:
        table = warehouse.table(QUARANTINED_ROSTER)
        quarantine(
            table, filter_invalid(validated_feed), resolve_delivery_name(feed, delivery)
        )

    def insert_valid_rows(person_type: str) -> None:
        valid_rows = filter_valid(validated_feed).filter(
            F.col("person_type") == person_type
        )
        _insert_with_new_ids(
            warehouse,
            person_type,
            deduplicate_by_key(valid_rows, ["badge_id"], ["row_id"]),
        )

    run_together(
        warehouse.spark,
        quarantine_invalid_rows,
        partial(insert_valid_rows, STUDENT),
        partial(insert_valid_rows, TEACHER),
    )


def dim_date_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Populate or extend the date dimension, with its weekend and holiday flags, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_dates(warehouse, read_input(spark, data_dir, "holidays"))
    return warehouse.table(DIM_DATE).read()


def dimension_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the roster feed's new people to the student and teacher dimensions.

    Returns both dimensions. ``is_new`` flags people who are not in the input dimensions.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    students, teachers = read_people(spark, data_dir)
    store_people(warehouse, students, teachers)
    apply_roster_feed(warehouse, read_input(spark, data_dir, "roster_feed"))

    join_keys = ["person_type", "badge_id"]
    input_roster = (
        build_roster(students, teachers)
        .select(*join_keys, F.lit(False).alias("is_new"))
        .distinct()
    )
    updated_roster = build_roster(
        warehouse.table(STUDENTS).read(), warehouse.table(TEACHERS).read()
    )
    return updated_roster.join(input_roster, join_keys, "left").fillna({"is_new": True})


def seed_people_from_badges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build placeholder dimension rows for badges with swipes, for use before rosters exist.

    If ``warehouse_dir`` is set, rows for new badges are also inserted there. Like any existing
    row, they then take precedence over later rosters.
    """
    people = build_placeholder_people(read_input(spark, data_dir, "badge_events"))
    if warehouse_dir is not None:
        for person_type in DIMENSIONS:
            people_of_type = people.filter(F.col("person_type") == person_type)
            _insert_with_new_ids(
                Warehouse(spark, warehouse_dir), person_type, people_of_type
            )
    return people
