"""Tests for loads into a persistent warehouse: idempotency, recovery, quarantine and isolation."""

import csv
from datetime import date, timedelta
from functools import partial
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gatebook.catalog import get_jobs
from gatebook.definitions import load_statement
from gatebook.operators.calendars import (
    REPORT_PERIOD_CONF_KEY,
    WAREHOUSE_PERIOD_CONF_KEY,
)
from gatebook.operators.facts import daily_fact
from gatebook.operators.keys import ConstraintViolation
from gatebook.operators.sessions import pair_swipes
from gatebook.plans import (
    analysis_facts,
    build,
    dimensions,
    events,
    exports,
    repair,
    text_ingest,
)
from gatebook.plans.daily_fact import (
    daily_fact_backfill,
    daily_fact_load,
    weekly_fact_backfill,
    weekly_fact_compat,
    weekly_fact_load,
)
from gatebook.plans.dashboard import warehouse_report
from gatebook.reports.quality import table_audit
from gatebook.session import run_together
from gatebook.sources.inputs import read_input
from gatebook.sources.table import UnfinishedTable
from gatebook.sources.warehouse import (
    DAILY_FACT,
    EVENTS,
    MONTHLY_FACT,
    STUDENTS,
    TEACHERS,
    Warehouse,
)
from tests.samples import (
    parse_time,
    generate_edge_case_tables,
    days,
    random_swipes,
    swipes,
)
from tests.support import (
    add_file,
    assert_matches_sql_definition,
    assert_same_rows,
    list_data_files,
    to_sorted_rows,
    run_sql,
    settings,
    write_inputs,
)


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def read_stored_hours(warehouse):
    fact_rows = warehouse.table(DAILY_FACT).read().collect()
    return {(row.badge_id, row.date_id.day): row.total_hours for row in fact_rows}


def list_fact_files(warehouse, day):
    return list_data_files(
        f"{warehouse.table(DAILY_FACT).folder.path}/date_id=2026-01-{day:02}"
    )


def test_daily_load_overwrites_its_partition_even_with_empty_result(
    spark, tmp_path, warehouse
):
    history = swipes(A="01-05 09:00 IN, 01-07 09:00 OUT")
    before_dir = write_inputs(tmp_path / "before", badge_events=history)
    after_dir = write_inputs(tmp_path / "after", badge_events=history[:1])
    daily_fact_backfill(spark, before_dir, warehouse.folder.path)
    files_before = list_fact_files(warehouse, 5)
    assert daily_fact_load(
        spark, after_dir, warehouse.folder.path, date(2026, 1, 6)
    ).isEmpty()
    assert read_stored_hours(warehouse) == {("A", 5): 15, ("A", 7): 9}
    assert list_fact_files(warehouse, 5) == files_before
    assert daily_fact_backfill(spark, after_dir, warehouse.folder.path).isEmpty()


def generate_daily_visits(num_days):
    """Generate swipes for a one-hour visit per day from 1 January, cycling through seven badges."""
    start_times = [
        parse_time("01-01 08:00") + timedelta(days=day) for day in range(num_days)
    ]
    return [
        (
            1000 + 2 * day + hour,
            f"regular-{day % 7}",
            start + timedelta(hours=hour),
            event_type,
        )
        for day, start in enumerate(start_times)
        for hour, event_type in enumerate(["IN", "OUT"])
    ]


def test_warehouse_loads_and_repairs_prune_unrelated_partitions(
    spark, tmp_path, warehouse, dates_read
):
    history = generate_daily_visits(90) + swipes(
        sixty_days="01-10 12:00 IN, 03-11 12:00 OUT",
        never_closed="01-03 12:00 IN",
        opened_twice="01-04 12:00 IN, 03-20 12:00 IN",
        closed_late="03-24 22:00 IN",
    )
    late_swipes = swipes(100, closed_late="03-26 01:00 OUT")
    data_dir = write_inputs(tmp_path / "data", badge_events=history)
    folder = warehouse.folder.path
    build.warehouse_run(spark, data_dir, folder)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        daily_dates = dates_read(
            partial(daily_fact_load, spark, folder, folder, date(2026, 2, 10))
        )
        weekly_dates = dates_read(
            partial(weekly_fact_load, spark, folder, folder, date(2026, 2, 1))
        )
        inbox_dir = write_inputs(tmp_path / "inbox", event_inbox=late_swipes)
        delivery = events.append_swipes(
            warehouse, read_input(spark, inbox_dir, "event_inbox")
        )
        run_repair = partial(repair.repair_daily_fact, warehouse, delivery)
        assert dates_read(run_repair, "date_id") == {"03-24", "03-25", "03-26"}
        assert dates_read(run_repair) == {"03-24", "03-26"}
    assert daily_dates == {"01-10", "02-10", "03-11"}
    assert weekly_dates == {"01-10", "03-11", *(f"02-0{day}" for day in range(1, 8))}
    add_file(data_dir, "badge_events", late_swipes)
    assert_matches_sql_definition(
        warehouse.table(DAILY_FACT).read(), "daily_fact_backfill", data_dir
    )


def test_warehouse_loads_include_unindexed_deliveries(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("gatebook.sources.swipes.APPENDS_PER_FOLD", 3)
    rows = random_swipes(
        9, 3000, days(date(2026, 2, 20), 50), [str(n) for n in range(300)]
    )
    folder = warehouse.folder.path
    full_data_dir = write_inputs(tmp_path / "all", badge_events=rows)
    build.warehouse_run(
        spark, write_inputs(tmp_path / "history", badge_events=rows[900:]), folder
    )
    events.event_append(
        spark, write_inputs(tmp_path / "next", event_inbox=rows[:900]), folder
    )
    for output_dir in (None, folder):
        assert_matches_sql_definition(
            daily_fact_load(spark, folder, output_dir), "daily_fact_load", full_data_dir
        )
        assert_matches_sql_definition(
            weekly_fact_load(spark, folder, output_dir),
            "weekly_fact_load",
            full_data_dir,
        )


def test_backfill_scans_swipes_once_regardless_of_step_count(
    spark, tmp_path, monkeypatch
):
    history = generate_daily_visits(420) + swipes(A="01-10 12:00 IN, 11-11 12:00 OUT")
    data_dir = write_inputs(tmp_path, badge_events=history)
    original_write = DataFrameWriter.parquet
    scan_counts = []

    def spy_write(writer, *args, **kwargs):
        scan_counts[-1] += any(
            "/badge_events." in path for path in writer._df.inputFiles()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    for step_days, num_steps in ((420, 1), (20, 21)):
        scan_counts.append(0)
        folder = str(tmp_path / f"in-{num_steps}")
        fact_df = daily_fact_backfill(
            spark, data_dir, folder, run_id="all", step_days=step_days
        )
        assert len(Warehouse(spark, folder).finished_steps("all")) == num_steps
        assert_matches_sql_definition(fact_df, "daily_fact_backfill", data_dir)
    assert scan_counts == [1, 1]


def test_resumed_backfill_skips_completed_steps(spark, tmp_path, warehouse, with_stops):
    history = swipes(
        A="01-01 12:00 IN, 01-06 12:00 OUT",
        B="01-02 08:00 IN, 01-03 09:00 OUT, 01-04 08:00 IN, 01-05 09:00 OUT",
    )
    data_dir = write_inputs(tmp_path / "data", badge_events=history)
    folder = warehouse.folder.path
    run = partial(
        daily_fact_backfill, spark, data_dir, folder, run_id="catch-up", step_days=2
    )
    fact_df, num_interruptions = with_stops(run, folder)
    assert num_interruptions == 2
    assert_matches_sql_definition(fact_df, "daily_fact_backfill", data_dir)
    files_before = list_data_files(folder)
    run()
    assert list_data_files(folder) == files_before


def test_outlier_timestamp_adds_no_backfill_steps(spark, tmp_path, warehouse):
    future_swipe = (9, "B", parse_time("01-05 08:00", year=2099), "IN")
    history = [*swipes(A="01-05 08:00 IN, 01-05 09:00 OUT"), future_swipe]
    data_dir = write_inputs(tmp_path / "data", badge_events=history)
    daily_fact_backfill(spark, data_dir, warehouse.folder.path, run_id="catch-up")
    assert warehouse.finished_steps("catch-up") == {"daily_2026-01-01_2099-01-05"}
    assert read_stored_hours(warehouse) == {("A", 5): 1}


def test_weekly_backfill_covers_stored_date_dimension(spark, tmp_path, warehouse):
    history = swipes(A="01-05 20:00 IN", B="01-11 12:00 IN, 01-20 12:00 OUT")
    data_dir = write_inputs(tmp_path / "data", badge_events=history)
    folder = warehouse.folder.path
    for period in ("2026-01-05/2026-01-09", "2026-01-08/2026-01-12"):
        with settings(spark, {WAREHOUSE_PERIOD_CONF_KEY: period}):
            dim_date_df = dimensions.dim_date_load(spark, data_dir, folder)
    assert dim_date_df.count() == 8
    weekly_fact_backfill(spark, data_dir, folder, step_days=7)
    no_attendance = {("NO_ATTENDANCE", day): 0 for day in range(6, 11)}
    assert read_stored_hours(warehouse) == {
        ("A", 5): 4,
        ("B", 11): 12,
        ("B", 12): 24,
        **no_attendance,
    }


def test_multi_step_weekly_backfill_matches_single_job_result(spark, awkward_data):
    fact_df = weekly_fact_backfill(spark, awkward_data, step_days=4)
    assert_matches_sql_definition(fact_df, "weekly_fact_backfill", awkward_data)


def test_repair_processes_all_pending_deliveries_and_is_idempotent(
    spark, tmp_path, warehouse
):
    # Use many badges with few swipes each so that late swipes fall into every kind of gap.
    rows = random_swipes(
        6, 4000, days(date(2026, 1, 1), 14), [str(n) for n in range(400)]
    )
    folder = warehouse.folder.path
    build.warehouse_run(
        spark, write_inputs(tmp_path / "history", badge_events=rows[600:]), folder
    )
    events.event_append(
        spark, write_inputs(tmp_path / "first", event_inbox=rows[:300]), folder
    )
    second_inbox_dir = write_inputs(tmp_path / "second", event_inbox=rows[300:600])
    run = partial(repair.late_event_repair, spark, second_inbox_dir, folder)
    changes = to_sorted_rows(run())
    rebuilt_df = daily_fact(pair_swipes(warehouse.table(EVENTS).read()))
    assert_same_rows(warehouse.table(DAILY_FACT).read(), rebuilt_df)
    files_before = list_data_files(warehouse.table(DAILY_FACT).folder.path)
    assert_same_rows(run(), changes)
    assert list_data_files(warehouse.table(DAILY_FACT).folder.path) == files_before


def test_repair_inserts_and_deletes_rows_only_in_affected_partitions(
    spark, tmp_path, warehouse
):
    history = swipes(
        closed_late="01-06 22:00 IN",
        broken_late="01-02 08:00 IN, 01-02 09:00 OUT, 01-04 23:00 IN, 01-05 01:00 OUT",
    )
    late_swipes = swipes(100, closed_late="01-07 03:00 OUT", broken_late="01-04 23:30")
    folder = warehouse.folder.path
    repair.late_event_repair(
        spark, write_inputs(tmp_path / "first", badge_events=history), folder
    )
    weekly_fact_load(spark, folder, folder, date(2026, 1, 2))
    files_before = list_fact_files(warehouse, 2)
    repair.late_event_repair(
        spark, write_inputs(tmp_path / "next", event_inbox=late_swipes), folder
    )
    assert read_stored_hours(warehouse) == {
        ("broken_late", 2): 1,
        ("NO_ATTENDANCE", 3): 0,
        ("broken_late", 4): 1,
        ("NO_ATTENDANCE", 5): 0,
        ("closed_late", 6): 2,
        ("closed_late", 7): 3,
        ("NO_ATTENDANCE", 8): 0,
    }
    assert list_fact_files(warehouse, 2) == files_before


def test_repair_recomputes_each_date_with_its_original_load_rule(spark, tmp_path):
    rows = random_swipes(
        7, 2500, days(date(2025, 12, 29), 20), [str(n) for n in range(300)]
    )

    def build_warehouse(name, history):
        folder = str(tmp_path / f"{name}-warehouse")
        build.warehouse_run(
            spark, write_inputs(tmp_path / name, badge_events=history), folder
        )
        weekly_fact_compat(spark, folder, folder, date(2026, 1, 11))
        weekly_fact_load(spark, folder, folder, date(2026, 1, 4))
        daily_fact_load(spark, folder, folder, date(2026, 1, 7))
        return Warehouse(spark, folder)

    repaired, rebuilt = run_together(
        spark,
        partial(build_warehouse, "old", rows[60:]),
        partial(build_warehouse, "all", rows),
    )
    hours_before = read_stored_hours(repaired)
    inbox_dir = write_inputs(tmp_path / "next", event_inbox=rows[:60])
    changes = repair.late_event_repair(spark, inbox_dir, repaired.folder.path).collect()
    assert_same_rows(
        repaired.table(DAILY_FACT).read(), rebuilt.table(DAILY_FACT).read()
    )
    changed_keys = {
        key for key, _ in hours_before.items() ^ read_stored_hours(rebuilt).items()
    }
    assert changed_keys == {
        (r.badge_id, r.date_id.day) for r in changes if r.old_hours != r.new_hours
    }


def test_first_repair_preserves_load_rule_of_earlier_runs(spark, tmp_path, warehouse):
    history = swipes(A="01-05 20:00 IN, 01-12 20:00 IN")
    late_swipes = swipes(100, B="01-06 22:00 IN")
    data_dir = write_inputs(
        tmp_path / "data", badge_events=history, event_inbox=late_swipes
    )
    weekly_fact_load(spark, data_dir, warehouse.folder.path, date(2026, 1, 4))
    repair.late_event_repair(spark, data_dir, warehouse.folder.path)
    no_attendance = {("NO_ATTENDANCE", day): 0 for day in (4, 7, 8, 9, 10)}
    assert read_stored_hours(warehouse) == {("A", 5): 4, ("B", 6): 2, **no_attendance}


def test_visit_and_swipe_loads_are_complete_in_either_order(
    spark, medium_data, tmp_path
):
    def run_loads(*loads):
        folder = str(tmp_path / loads[0].__name__)
        for load in loads:
            load(spark, medium_data, folder)
        return Warehouse(spark, folder).table(EVENTS).read()

    loads = events.visit_event_load, events.event_append
    forward_df, reverse_df = run_together(
        spark, partial(run_loads, *loads), partial(run_loads, *loads[::-1])
    )
    assert_same_rows(forward_df, reverse_df)
    sql_results = (
        run_sql(medium_data, load_statement(name))
        for name in ("event_append", "visit_events")
    )
    assert forward_df.count() == sum(map(len, sql_results))


def test_initial_load_with_two_rules_pairs_and_writes_once(
    spark, small_data, warehouse, writes, monkeypatch
):
    monkeypatch.setattr("gatebook.plans.daily_fact.SWIPES_PER_FILE", 30, raising=False)
    fact_df = repair.warehouse_refresh(spark, small_data, warehouse.folder.path)
    assert_matches_sql_definition(fact_df, "warehouse_refresh", small_data)
    initial_writes = takewhile(lambda write: "/quarantine" not in write[0], writes)
    tables_from_swipes = [
        Path(path).stem
        for path, df in initial_writes
        if any("/event_date=" in file for file in df.inputFiles())
    ]
    assert sorted(tables_from_swipes) == [DAILY_FACT.name, "swiped_days"]


def test_refresh_is_idempotent(spark, awkward_data, warehouse):
    repair.warehouse_refresh(spark, awkward_data, warehouse.folder.path)
    files_before = list_data_files(warehouse.table(DAILY_FACT).folder.path)
    fact_df = repair.warehouse_refresh(spark, awkward_data, warehouse.folder.path)
    assert_matches_sql_definition(fact_df, "warehouse_refresh", awkward_data)
    assert list_data_files(warehouse.table(DAILY_FACT).folder.path) == files_before


def test_dashboard_preserves_stored_dates_and_loads_missing_dates(
    spark, tmp_path, warehouse
):
    history = swipes(A="01-05 20:00 IN, 02-02 08:00 IN, 02-02 09:00 OUT")
    data_dir = write_inputs(tmp_path / "data", badge_events=history)
    folder = warehouse.folder.path
    weekly_fact_load(spark, data_dir, folder, date(2026, 1, 4))
    weekly_fact_load(spark, data_dir, folder, date(2026, 3, 1))
    for _ in range(2):
        report_df = warehouse_report(spark, data_dir, folder).drop("year", "department")
        assert list(map(tuple, report_df.collect())) == [
            ("monthly", 1, 1, None, 4.0),
            ("monthly", 2, 2, None, 1.0),
            ("role", 1, None, "Student", 5.0),
        ]
    exported_df = spark.read.parquet(f"{folder}/exports/dashboard/monthly.parquet")
    assert [row.place for row in exported_df.collect()] == [1, 2]


def test_failed_rebuild_does_not_produce_empty_report(
    spark, awkward_data, warehouse, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_hint = dataframe_cls.hint

    def fail_after_shuffle(*args):
        error_expr = F.when(F.rand() < 2, F.raise_error(F.lit("no good"))).cast(
            "double"
        )
        return original_hint(*args).withColumn("total_hours", error_expr)

    def run_failing_rebuild():
        with monkeypatch.context() as patch, pytest.raises(Exception, match="no good"):
            patch.setattr(dataframe_cls, "hint", fail_after_shuffle)
            analysis_facts.span_fact_load(spark, awkward_data, warehouse.folder.path)

    run_failing_rebuild()
    with pytest.raises(UnfinishedTable):
        get_jobs()["monthly_trend"](spark, warehouse.folder.path)
    analysis_facts.span_fact_load(spark, awkward_data, warehouse.folder.path)
    run_failing_rebuild()
    trend_df = get_jobs()["monthly_trend"](spark, warehouse.folder.path)
    assert_matches_sql_definition(trend_df, "monthly_trend", awkward_data)


def test_audit_detects_duplicates_and_nulls_in_every_key(spark, warehouse):
    people = [(1, "A"), (1, "B"), (2, "C"), (3, "C"), (4, "C"), (5, None)]
    monthly_rows = [
        ("A", "student", 2025, month, 1.0, 1, 7, 202500 + month) for month in (1, 2)
    ]
    seed_data = [
        (STUDENTS, [(*person, None, None, None) for person in people]),
        (TEACHERS, [(*person, None, None) for person in people[:2]]),
        (MONTHLY_FACT, monthly_rows),
    ]
    for spec, rows in seed_data:
        warehouse.table(spec).append(spark.createDataFrame(rows, spec.schema))
    expected = [
        ("students", "badge_id", 6, 4, 1, 1),
        ("students", "student_id", 6, 5, 1, 0),
        ("teachers", "badge_id", 2, 2, 0, 0),
        ("teachers", "teacher_id", 2, 1, 1, 0),
        ("fact_attendance_monthly", "badge_id, person_type, year, month", 2, 2, 0, 0),
        ("fact_attendance_monthly", "fact_id", 2, 1, 1, 0),
    ]
    assert_same_rows(table_audit(spark, warehouse.folder.path), expected)


def test_duplicate_badge_rows_are_quarantined(spark, tmp_path, warehouse):
    original = (3, "A", "Ann", None, None)
    duplicate = (9000, "A", "Anna", None, None)
    feed = [(1, "student", "B", "Ben", None, None)]
    data_dir = write_inputs(
        tmp_path / "data", students=[duplicate, original], roster_feed=feed
    )
    for _ in range(2):
        people_df = dimensions.dimension_load(spark, data_dir, warehouse.folder.path)
    ann, ben = people_df.orderBy("badge_id").collect()
    assert (ann.person_id, ann.name) == (3, "Ann") and ben.person_id > 9000
    rejected_df = (
        warehouse.table(dimensions.QUARANTINED_PEOPLE["student"])
        .read()
        .drop("delivery")
    )
    assert_same_rows(rejected_df, [(*duplicate, "repeated_badge")])


def test_second_visit_delivery_updates_fact_incrementally(spark, tmp_path, warehouse):
    def load_visits(name, *intervals):
        visits = [
            ("A", *(time and parse_time(time) for time in visit)) for visit in intervals
        ]
        data_dir = write_inputs(tmp_path / name, visits=visits)
        build.source_to_daily_fact(spark, data_dir, warehouse.folder.path)

    load_visits("first", ("01-02 08:00", "01-02 10:00"), ("01-05 20:00", None))
    files_before = list_fact_files(warehouse, 2)
    load_visits("second", (None, "01-06 01:00"), ("01-06 08:00", "01-06 10:00"))
    assert read_stored_hours(warehouse) == {("A", 2): 2, ("A", 5): 4, ("A", 6): 3}
    assert list_fact_files(warehouse, 2) == files_before


def test_rejected_swipes_are_quarantined_once(spark, awkward_data, warehouse):
    for _ in range(2):
        events.event_append(spark, awkward_data, warehouse.folder.path)
    rejected_df = warehouse.table(events.QUARANTINED_EVENTS).read().drop("delivery")
    assert_matches_sql_definition(rejected_df, "rejected_events", awkward_data)


def test_visits_are_appended_once_with_new_event_ids(
    spark, awkward_data, warehouse, with_stops
):
    tables = generate_edge_case_tables()
    folder = warehouse.folder.path
    added_df, _ = with_stops(
        partial(events.visit_event_load, spark, awkward_data, folder), folder
    )
    assert_matches_sql_definition(
        added_df.drop("event_id"), "visit_events", awkward_data
    )
    ids = [event_id for (event_id,) in to_sorted_rows(added_df.select("event_id"))]
    assert len(set(ids)) == len(ids)
    assert min(ids) > max(row[0] for row in tables["badge_events"])
    assert warehouse.table(EVENTS).read().count() == len(ids) + len(
        tables["badge_events"]
    )
    rejected_df = (
        warehouse.table(events.QUARANTINED_VISITS).read().drop("reason", "delivery")
    )
    assert_same_rows(
        rejected_df, [visit for visit in tables["visits"] if None in visit]
    )


def test_roster_adds_new_badges_once_and_preserves_ids(
    spark, awkward_data, warehouse, with_stops
):
    tables = generate_edge_case_tables()
    folder = warehouse.folder.path
    run = partial(dimensions.dimension_load, spark, awkward_data, folder)
    people, _ = with_stops(run, folder)
    assert_matches_sql_definition(
        people.drop("person_id"), "loaded_people", awkward_data
    )
    people = people.collect()
    for person_type in ("student", "teacher"):
        stored_ids = {row[1]: row[0] for row in tables[f"{person_type}s"]}
        ids = {
            row.badge_id: row.person_id
            for row in people
            if row.person_type == person_type
        }
        assert len(set(ids.values())) == len(ids) > len(stored_ids)
        assert {
            badge: n for badge, n in ids.items() if n <= max(stored_ids.values())
        } == stored_ids
    assert_same_rows(run(), people)

    rejected_df = (
        warehouse.table(dimensions.QUARANTINED_ROSTER).read().drop("reason", "delivery")
    )
    feed = tables["roster_feed"]
    invalid_rows = [
        row for row in feed if row[1] not in ("student", "teacher") or row[2] is None
    ]
    assert_same_rows(rejected_df, invalid_rows)


def test_conflicting_person_id_is_reassigned(spark, tmp_path, warehouse):
    def load_students(name, *students):
        rows = [(*student, None, None, None) for student in students]
        data_dir = write_inputs(tmp_path / name, students=rows)
        people_df = dimensions.dimension_load(spark, data_dir, warehouse.folder.path)
        return {row.badge_id: row.person_id for row in people_df.collect()}

    load_students("first", (1, "A"))
    ids = load_students("second", (1, "B"), (2, "C"), (3, "A"))
    assert ids.pop("B") > 2
    assert ids == {"A": 1, "C": 2}


def test_placeholders_are_stored_once(spark, tmp_path, warehouse):
    history = swipes(
        BADGE000008="01-05 08:00 IN", TEACHER00003="01-05 08:00", guest="01-05 08:00"
    )
    data_dir = write_inputs(tmp_path / "data", badge_events=history)
    for _ in range(2):
        dimensions.seed_people_from_badges(spark, data_dir, warehouse.folder.path)
    students_df = warehouse.table(STUDENTS).read().drop("student_id")
    teachers_df = warehouse.table(TEACHERS).read().drop("teacher_id")
    assert_same_rows(students_df, [("BADGE000008", "Student_8", "Engineering", "1")])
    assert_same_rows(teachers_df, [("TEACHER00003", "Teacher_3", "Law")])


def test_monthly_fact_is_fully_overwritten(
    spark, small_data, awkward_data, warehouse_dir
):
    for data_dir in (small_data, awkward_data):
        fact_df = analysis_facts.monthly_fact_load(spark, data_dir, warehouse_dir)
        assert_matches_sql_definition(fact_df.drop("fact_id"), "monthly_fact", data_dir)
        assert fact_df.select("fact_id").dropna().distinct().count() == fact_df.count()


def test_span_fact_respects_configured_report_period(spark, awkward_data):
    with settings(spark, {REPORT_PERIOD_CONF_KEY: "2025-12-31/2026-06-30"}):
        fact_df = analysis_facts.span_fact_load(spark, awkward_data)
    assert_same_rows(fact_df.select("date_id").distinct(), [(20251231,), (20260101,)])


def test_quarantine_preserves_raw_text(spark, awkward_data, warehouse):
    for job, source, spec in (
        (text_ingest.swipe_log_ingest, "swipe_log", text_ingest.QUARANTINED_LOG),
        (text_ingest.swipe_file_ingest, "swipe_lines", text_ingest.QUARANTINED_LINES),
    ):
        result_df = job(spark, awkward_data, warehouse.folder.path)
        status_by_id = {row[0]: row.status for row in result_df.collect()}
        rows = [
            (*row, status_by_id[row[0]]) for row in generate_edge_case_tables()[source]
        ]
        rejected_df = warehouse.table(spec).read().drop("delivery")
        assert_same_rows(rejected_df, [row for row in rows if row[-1] != "accepted"])


def test_duplicate_swipe_keys_abort_fact_build(spark, tmp_path, warehouse):
    duplicated_swipes = swipes(A="01-05 08:00 IN, 01-05 09:00 OUT") * 2
    data_dir = write_inputs(tmp_path / "data", badge_events=duplicated_swipes)
    with pytest.raises(ConstraintViolation):
        build.warehouse_run(spark, data_dir, warehouse.folder.path)
    assert not {EVENTS.name, DAILY_FACT.name} & set(warehouse.stored())


def test_department_report_reuses_fact_when_it_contains_only_sessions(
    spark, small_data, warehouse_dir
):
    def report_reads_raw_events():
        report_df = get_jobs()["department_engagement"](spark, warehouse_dir)
        assert_matches_sql_definition(report_df, "department_engagement", small_data)
        return any("/badge_events." in path for path in report_df.inputFiles())

    build.warehouse_run(spark, small_data, warehouse_dir)
    assert not report_reads_raw_events()
    weekly_fact_load(spark, warehouse_dir, warehouse_dir)
    assert report_reads_raw_events()
