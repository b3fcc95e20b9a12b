"""Export results for charts, spreadsheets and dashboards. Each run overwrites the previous output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import year_and_month
from gatebook.functions.times import micros_to_hours
from gatebook.operators.calendars import (
    build_date_range,
    build_dim_date,
    get_warehouse_period,
)
from gatebook.operators.facts import daily_fact
from gatebook.operators.people import build_person_lookup, with_role
from gatebook.operators.ranking import (
    DEFAULT_BOTTOM_N,
    DEFAULT_TOP_N,
    sum_by_badge,
    rank_people,
    sum_by_dimension,
)
from gatebook.operators.trends import (
    MONTH_KEY,
    sum_by_month,
    get_monthly_totals_for_top_names,
    sum_by_role,
)
from gatebook.reports.datasets import (
    read_log_spans,
    read_paired_events,
    read_daily_fact_if_current,
)
from gatebook.session import run_together
from gatebook.sources.inputs import CSV_DIALECT, read_input, read_people
from gatebook.sources.scratch import Scratch
from gatebook.sources.table import TableSpec
from gatebook.sources.warehouse import Warehouse

# Ranking table name -> (dimension, row limit, whether to rank in ascending order).
RANKING_TABLES = {
    "top_students": ("students", DEFAULT_TOP_N, False),
    "lowest_students": ("students", DEFAULT_BOTTOM_N, True),
    "top_teachers": ("teachers", DEFAULT_TOP_N, False),
    "lowest_teachers": ("teachers", DEFAULT_BOTTOM_N, True),
}
STAR_MEASURES = ("badge_id", "date_id", "total_hours", "total_sessions")
STAR_PERSON_COLUMNS = ("role", "name", "department", "year_or_sem")
STAR_DATE_COLUMNS = ("day_of_week", "week_of_year", "is_weekend", "is_holiday")


def write_export(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    partition: str | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the export ``name`` with ``df`` and return the written table."""
    spec = TableSpec(
        f"exports/{name}", df.schema.toNullable(), (), partition, order=tuple(order)
    )
    table = warehouse.table(spec)
    table.replace_all(df)
    return table.read()


def _format_section(totals: DataFrame, label: str | None = None) -> DataFrame:
    totals_in_hours = totals.withColumn("total_hours", micros_to_hours("micros")).drop(
        "micros"
    )
    return (
        totals_in_hours.withColumnRenamed(label, "label") if label else totals_in_hours
    )


def attendance_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the attendance report's five datasets and return their union, labelled by ``section``.

    The log is read once and aggregated to span hours per badge and month, so the sections agree.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    students, teachers = read_people(spark, data_dir)
    spans = read_log_spans(spark, data_dir)

    def write_section(name: str, df: DataFrame) -> DataFrame:
        order = [column for column in MONTH_KEY if column in df.columns]
        exported_df = write_export(warehouse, f"report/{name}", df, order=order)
        return exported_df.withColumn("section", F.lit(name))

    with Scratch(spark) as scratch:
        monthly_totals = scratch.save(sum_by_badge(spans, *year_and_month("full_date")))
        top_students = rank_people(monthly_totals, students, ["name"], DEFAULT_TOP_N)
        sections = {
            "monthly": _format_section(sum_by_month(monthly_totals)),
            "subject": _format_section(
                sum_by_dimension(monthly_totals, teachers, [*MONTH_KEY, "department"]),
                "department",
            ),
            "top_teachers": _format_section(
                get_monthly_totals_for_top_names(monthly_totals, teachers), "name"
            ),
            "role": _format_section(sum_by_role(monthly_totals, teachers), "role"),
            "top_students": top_students.withColumnRenamed("name", "label"),
        }
        exported_sections = run_together(
            spark, *(partial(write_section, *item) for item in sections.items())
        )
    report = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), exported_sections
    )
    return report.select("section", *MONTH_KEY, "label", "total_hours")


def ranking_tables_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the top and bottom student and teacher rankings as four tables, in Parquet and CSV."""
    warehouse = Warehouse(spark, warehouse_dir)

    def write_ranking(totals: DataFrame, name: str) -> DataFrame:
        dimension, limit, ascending = RANKING_TABLES[name]
        people = read_input(spark, data_dir, dimension)
        ranking = rank_people(totals, people, ["name", "department"], limit, ascending)
        exported_df = write_export(warehouse, f"rankings/{name}", ranking)
        writer = exported_df.orderBy("place").limit(limit).write.options(**CSV_DIALECT)
        writer.csv(
            (warehouse.folder / f"exports/rankings/{name}.csv").path, mode="overwrite"
        )
        return exported_df.select(F.lit(name).alias("list_name"), "*")

    with Scratch(spark) as scratch:
        totals = scratch.save(sum_by_badge(read_log_spans(spark, data_dir)))
        tables = run_together(
            spark, *(partial(write_ranking, totals, name) for name in RANKING_TABLES)
        )
    return reduce(DataFrame.union, tables)


def attendance_star_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the daily fact with its person and date attributes as one denormalised table."""
    people = build_person_lookup(*read_people(spark, data_dir))
    period = get_warehouse_period(spark)
    dates = build_dim_date(
        build_date_range(spark, period), read_input(spark, data_dir, "holidays")
    )
    fact = read_daily_fact_if_current(spark, data_dir)
    if fact is None:
        fact = daily_fact(read_paired_events(spark, data_dir), period)
    # Broadcast the dates, which are bounded by the period. The person lookup may be too large.
    joined_df = with_role(fact, people).join(F.broadcast(dates), "date_id")
    wide_df = joined_df.select(*STAR_MEASURES, *STAR_PERSON_COLUMNS, *STAR_DATE_COLUMNS)
    return write_export(
        Warehouse(spark, warehouse_dir), "attendance_star", wide_df, partition="date_id"
    )
