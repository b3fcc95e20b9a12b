"""Final warehouse stage: build the dashboard's trends and rankings from the daily fact table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatebook.functions.dates import year_and_month
from gatebook.functions.times import micros_to_hours, hours_to_micros
from gatebook.operators.calendars import get_warehouse_period
from gatebook.operators.facts import is_no_attendance_row
from gatebook.operators.ranking import sum_by_badge, rank_top_n, sum_by_dimension
from gatebook.operators.trends import MONTH_KEY, sum_by_month, sum_by_role
from gatebook.plans.daily_fact import Backfill
from gatebook.plans.dimensions import store_people
from gatebook.plans.exports import RANKING_TABLES, write_export
from gatebook.session import run_together
from gatebook.sources.fact_record import FactRecord
from gatebook.sources.inputs import input_format, read_dated_events, read_input
from gatebook.sources.schemas import DOUBLE, INT, TEXT, schema
from gatebook.sources.scratch import Scratch
from gatebook.sources.warehouse import DAILY_FACT, STUDENTS, TEACHERS, Warehouse

SECTION_SCHEMA = schema(
    place=INT, year=INT, month=INT, label=TEXT, department=TEXT, total_hours=DOUBLE
)


def _load_missing_data(warehouse: Warehouse, data_dir: str) -> None:
    spark = warehouse.spark
    tables = [warehouse.table(spec) for spec in (STUDENTS, TEACHERS)]
    if any(table.is_new() for table in tables):
        source_dimensions = (
            (
                read_input(spark, data_dir, table.spec.name)
                if table.is_new()
                else table.read().limit(0)
            )
            for table in tables
        )
        store_people(warehouse, *source_dimensions)
    if FactRecord(warehouse).is_filled():
        return
    if warehouse.table(DAILY_FACT).is_new() or input_format(
        spark, data_dir, "badge_events"
    ):
        Backfill(warehouse, read_dated_events(spark, data_dir)).missing(
            get_warehouse_period(spark)
        )


def _number_chronologically(totals: DataFrame, name: str) -> DataFrame:
    """Number a trend's rows chronologically. There is at most one row per month and department."""
    sort_columns = [
        F.asc_nulls_last(column)
        for column in SECTION_SCHEMA.names
        if column in totals.columns
    ]
    row_number = F.row_number().over(
        Window.partitionBy(F.lit(name)).orderBy(*sort_columns)
    )
    return totals.filter("micros > 0").withColumn("place", row_number)


def _build_sections(
    monthly_totals: DataFrame, people: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build all dashboard sections from the total time per badge and month."""
    trends = {
        "monthly": sum_by_month(monthly_totals),
        "department": sum_by_dimension(
            monthly_totals, people["students"], [*MONTH_KEY, "department"]
        ),
        "subject": sum_by_dimension(
            monthly_totals, people["teachers"], [*MONTH_KEY, "department"]
        ),
        "role": sum_by_role(monthly_totals, people["teachers"]).withColumnRenamed(
            "role", "label"
        ),
    }
    sections = {
        name: _number_chronologically(totals, name) for name, totals in trends.items()
    }
    group_columns = ["label", "department"]
    for name, (dimension, limit, ascending) in RANKING_TABLES.items():
        totals = sum_by_dimension(
            monthly_totals,
            people[dimension].withColumnRenamed("name", "label"),
            group_columns,
        )
        sections[name] = rank_top_n(
            totals.filter("micros > 0"), "micros", group_columns, limit, ascending
        )
    return sections


def warehouse_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's four trends and four rankings from the fact table, and return them.

    Missing dimensions and dates are loaded first. Existing data is used as stored, regardless of
    which rule loaded it. Each section is written sorted by ``place``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _load_missing_data(warehouse, data_dir)
    people = {spec.name: warehouse.table(spec).read() for spec in (STUDENTS, TEACHERS)}
    fact = (
        warehouse.table(DAILY_FACT)
        .read()
        .withColumn("micros", hours_to_micros("total_hours"))
    )
    fact = fact.filter(
        get_warehouse_period(spark).contains("date_id") & ~is_no_attendance_row()
    )

    def write_section(name: str, df: DataFrame) -> DataFrame:
        df = df.withColumn("total_hours", micros_to_hours("micros")).to(SECTION_SCHEMA)
        exported_df = write_export(warehouse, f"dashboard/{name}", df, order=["place"])
        return exported_df.select(F.lit(name).alias("section"), "*")

    with Scratch(spark) as scratch:
        sections = _build_sections(
            scratch.save(sum_by_badge(fact, *year_and_month("date_id"))), people
        )
        exported_sections = run_together(
            spark, *(partial(write_section, *item) for item in sections.items())
        )
    return reduce(DataFrame.union, exported_sections).orderBy("section", "place")
