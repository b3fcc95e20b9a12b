"""Load the daily attendance fact table.

Daily and weekly runs share one table, partitioned by date. A run overwrites only its own date
partitions, even when the result is empty, and records its attendance rule for later repairs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import Period
from gatebook.operators.calendars import (
    build_date_range,
    build_labelled_dates,
    count_swipes_per_date,
    get_warehouse_period,
)
from gatebook.operators.facts import (
    AttendanceRule,
    compute_daily_subtotals,
    build_partitioned_fact,
    build_no_attendance_rows,
)
from gatebook.operators.sessions import (
    find_boundary_badges,
    pair_swipes,
    get_period_and_boundary_swipes,
)
from gatebook.sources.fact_record import FactRecord
from gatebook.sources.folders import Folder
from gatebook.sources.inputs import read_dated_events
from gatebook.sources.scratch import Scratch
from gatebook.sources.swipes import SwipeStore
from gatebook.sources.table import Table, TableSpec
from gatebook.sources.warehouse import DAILY_FACT, DIM_DATE, Warehouse

# Number of dates with swipes that a backfill commits per step.
BACKFILL_STEP_DAYS = 26 * 7
# Target number of swipes per task, and therefore per output file, for each backfilled date.
SWIPES_PER_FILE = 2_000_000


def get_dimension_dates(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the period's dates in the date dimension, using the default range if none is stored."""
    dim_table = warehouse.table(DIM_DATE)
    spark = warehouse.spark
    dimension = (
        build_date_range(spark, get_warehouse_period(spark))
        if dim_table.is_new()
        else dim_table.read()
    )
    return dimension.select("date_id").filter(period.contains("date_id"))


def build_attendance_fact(
    warehouse: Warehouse, paired_swipes: DataFrame, period: Period, rule: AttendanceRule
) -> DataFrame:
    """Build the period's fact rows using ``rule``. Weekly rules cover only dates in the dimension."""
    fact = rule.fact(paired_swipes, period)
    if rule is AttendanceRule.DAILY:
        return fact
    # Safe to broadcast: at most one row per date in the period.
    return fact.join(
        F.broadcast(get_dimension_dates(warehouse, period)), "date_id", "left_semi"
    )


def compute_subtotals_by_rule(
    warehouse: Warehouse,
    swipes: DataFrame,
    rules_by_date: Mapping[date, AttendanceRule],
) -> DataFrame:
    """Compute daily subtotals using each date's rule. Weekly dates not in the dimension are skipped."""
    span = Period.spanning(rules_by_date)
    used_rules = set(rules_by_date.values())
    dim_rows = (
        get_dimension_dates(warehouse, span).collect()
        if used_rules - {AttendanceRule.DAILY}
        else []
    )
    dim_dates = {day for (day,) in dim_rows}
    rule_labels = {
        day: rule.value
        for day, rule in rules_by_date.items()
        if rule is AttendanceRule.DAILY or day in dim_dates
    }
    dates = build_labelled_dates(warehouse.spark, "rule", rule_labels)
    return compute_daily_subtotals(
        swipes, dates, span or None, used_rules or {AttendanceRule.DAILY}
    )


def _overwrite_periods(
    warehouse: Warehouse,
    table: Table,
    fact: DataFrame,
    loads: Mapping[Period, AttendanceRule],
) -> None:
    """Overwrite the periods' partitions. Weekly rules write a no-attendance row for empty dates."""
    rules_by_date = {
        day: rule for period, rule in loads.items() for day in period.dates()
    }
    written_partitions = table.replace_partitions(fact, rules_by_date)
    empty_dates = [
        day
        for day in rules_by_date
        if rules_by_date[day] is not AttendanceRule.DAILY
        and str(day) not in written_partitions
    ]
    if empty_dates:
        dim_dates = get_dimension_dates(warehouse, Period.spanning(empty_dates))
        empty_dim_dates = dim_dates.filter(F.col("date_id").isin(empty_dates))
        table.replace_partitions(build_no_attendance_rows(empty_dim_dates), empty_dates)
    for period, rule in loads.items():
        FactRecord(warehouse).note_load(period, rule)


def reload_period(
    warehouse: Warehouse, swipes: DataFrame, period: Period, rule: AttendanceRule
) -> None:
    """Rebuild the period's partitions from the full swipe history or just the swipes around it."""
    fact = build_attendance_fact(warehouse, pair_swipes(swipes), period, rule)
    _overwrite_periods(warehouse, warehouse.table(DAILY_FACT), fact, {period: rule})


def _read_swipes_for_period(
    warehouse: Warehouse, data_dir: str, period: Period, scratch: Scratch
) -> DataFrame:
    """Read the swipes needed to compute a short period.

    A warehouse's index locates the boundary swipes on other dates. A plain input must be scanned.
    """
    source = Folder(warehouse.spark, data_dir)
    store = SwipeStore(source)
    if store.has_index():
        if source.path == warehouse.folder.path:
            store.update_index()
        return scratch.save(store.around(period, scratch))
    events = read_dated_events(warehouse.spark, data_dir)
    return scratch.save(
        get_period_and_boundary_swipes(
            events, period, find_boundary_badges(events, period)
        )
    )


class Backfill:
    """Backfills many runs at once. Restarting with the same ``run_id`` skips completed steps.

    Swipes are paired once, regardless of the number of rules and steps. If they exceed one step,
    the subtotals are staged, partitioned by step. The result does not depend on ``step_days``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        events: DataFrame,
        run_id: str | None = None,
        step_days: int = BACKFILL_STEP_DAYS,
    ) -> None:
        if step_days < 1:
            raise ValueError("A step needs at least one date")
        self.warehouse = warehouse
        self.events = events
        self.run_id = run_id
        self.step_days = step_days
        self.swipe_counts = count_swipes_per_date(events)
        self.swiped = sorted(self.swipe_counts)

    def missing(self, period: Period) -> None:
        """Run daily loads for the dates in the period that have never been loaded."""
        dates = period.overlap(Period.spanning(self.swiped)).dates()
        existing_partitions = self.warehouse.table(DAILY_FACT).partitions()
        rules_by_date = FactRecord(self.warehouse).loaded_by(
            day for day in dates if str(day) not in existing_partitions
        )
        periods = Period.runs(
            [day for day in rules_by_date if rules_by_date[day] is None]
        )
        self._in_steps(dict.fromkeys(periods, AttendanceRule.DAILY))

    def daily(self, first: date | None = None, last: date | None = None) -> None:
        """Run daily loads. The bounds default to the first and last dates with a swipe or fact row."""
        full_period = self._everything()
        self._in_steps(
            {
                Period(
                    first or full_period.first, last or full_period.last
                ): AttendanceRule.DAILY
            }
        )

    def by_own_rules(
        self, first: date | None = None, weekly: Collection[date] = ()
    ) -> None:
        """Load every date from ``first`` onward using the rule that last loaded it.

        Dates never loaded before use the weekly rule if listed in ``weekly``, else the daily rule.
        """
        full_period = self._everything(*weekly)
        dates = Period(first or full_period.first, full_period.last).dates()
        rules_by_date = FactRecord(self.warehouse).loaded_by(dates)
        for day in dates:
            rules_by_date[day] = rules_by_date[day] or (
                AttendanceRule.WEEKLY if day in weekly else AttendanceRule.DAILY
            )
        periods_by_rule = {
            rule: Period.runs([day for day in dates if rules_by_date[day] is rule])
            for rule in AttendanceRule
        }
        self._in_steps(
            {
                period: rule
                for rule in AttendanceRule
                for period in periods_by_rule[rule]
            }
        )

    def weekly(
        self,
        first_week: date | None = None,
        rule: AttendanceRule = AttendanceRule.WEEKLY,
    ) -> None:
        """Run weekly loads through the last swipe's week, capped at the end of the date dimension.

        ``first_week`` defaults to the first Sunday of the warehouse period.
        """
        first_week = (
            first_week or get_warehouse_period(self.warehouse.spark).first_sunday()
        )
        num_weeks = max(
            (Period.spanning(self.swiped).last - first_week).days // 7 + 1, 0
        )
        num_days = min(7 * num_weeks, len(Period(first_week, self._end_of_dimension())))
        self._in_steps(
            {Period(first_week, first_week + timedelta(days=num_days - 1)): rule}
        )

    def _everything(self, *extra_dates: date) -> Period:
        partition_dates = map(
            date.fromisoformat, self.warehouse.table(DAILY_FACT).partitions()
        )
        return Period.spanning([*self.swiped, *partition_dates, *extra_dates])

    def _end_of_dimension(self) -> date:
        dim_table = self.warehouse.table(DIM_DATE)
        if dim_table.is_new():
            return get_warehouse_period(self.warehouse.spark).last
        return dim_table.read().agg(F.max("date_id")).first()[0] or date.min

    def _steps(self, period: Period) -> list[Period]:
        # Count only dates with swipes, so an outlier from a faulty clock adds no empty steps.
        swipe_dates = [day for day in self.swiped if period.first <= day <= period.last]
        return period.split(swipe_dates[self.step_days :: self.step_days])

    def _in_steps(self, loads: Mapping[Period, AttendanceRule]) -> None:
        completed_steps = (
            self.warehouse.finished_steps(self.run_id) if self.run_id else set()
        )
        steps = {
            step: rule for period, rule in loads.items() for step in self._steps(period)
        }
        steps = {
            step: rule
            for step, rule in steps.items()
            if _step_name(step, rule) not in completed_steps
        }
        if not steps:
            return
        spark = self.warehouse.spark
        rules_by_date = {
            day: rule for step, rule in steps.items() for day in step.dates()
        }
        subtotals = compute_subtotals_by_rule(
            self.warehouse, self.events, rules_by_date
        )
        if sum(day in rules_by_date for day in self.swiped) <= self.step_days:
            self._load(subtotals, steps)
            return
        with Scratch(spark) as scratch:
            step_starts = {day: step.first for step in steps for day in step.dates()}
            # Safe to broadcast: one row per date in the pending steps.
            subtotals_by_step = subtotals.join(
                F.broadcast(build_labelled_dates(spark, "step", step_starts)), "date_id"
            )
            staging_table = Table(
                scratch, TableSpec("steps", subtotals_by_step.schema, partition="step")
            )
            staging_table.unshuffled().append(subtotals_by_step)
            for step, rule in steps.items():
                self._load(staging_table.read([step.first]), {step: rule})

    def _load(
        self, subtotals: DataFrame, steps: Mapping[Period, AttendanceRule]
    ) -> None:
        days = [day for step in steps for day in step.dates()]
        file_counts = {
            day: self.swipe_counts.get(day, 0) // SWIPES_PER_FILE + 1 for day in days
        }
        fact = build_partitioned_fact(
            subtotals, build_labelled_dates(self.warehouse.spark, "files", file_counts)
        )
        _overwrite_periods(
            self.warehouse, self.warehouse.table(DAILY_FACT).unshuffled(), fact, steps
        )
        if self.run_id is not None:
            for step, rule in steps.items():
                self.warehouse.note_finished(self.run_id, _step_name(step, rule))


def _step_name(step: Period, rule: AttendanceRule) -> str:
    return f"{rule.value}_{step.first}_{step.last}"


def _run_load(
    warehouse: Warehouse, data_dir: str, period: Period, rule: AttendanceRule
) -> DataFrame:
    with Scratch(warehouse.spark) as scratch:
        reload_period(
            warehouse,
            _read_swipes_for_period(warehouse, data_dir, period, scratch),
            period,
            rule,
        )
    return warehouse.table(DAILY_FACT).read(period.dates())


def daily_fact_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = date(2026, 3, 17),
) -> DataFrame:
    """Reload one date of the fact table from complete sessions and return its rows.

    Sessions of any length count. If ``data_dir`` is a warehouse, only the run date and the dates
    on which those sessions start or end are read.
    """
    return _run_load(
        Warehouse(spark, warehouse_dir),
        data_dir,
        Period(run_date, run_date),
        AttendanceRule.DAILY,
    )


def weekly_fact_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    week_start: date = date(2026, 3, 15),
) -> DataFrame:
    """Reload one week, closing unmatched IN swipes at midnight, and return its rows."""
    return _run_load(
        Warehouse(spark, warehouse_dir),
        data_dir,
        Period.week(week_start),
        AttendanceRule.WEEKLY,
    )


def daily_fact_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
    run_id: str | None = None,
    step_days: int = BACKFILL_STEP_DAYS,
) -> DataFrame:
    """Backfill the daily loads, many dates per job, and return the fact table.

    The default range is from the start of the date dimension through the latest swipe.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    first = first or get_warehouse_period(spark).first
    Backfill(warehouse, read_dated_events(spark, data_dir), run_id, step_days).daily(
        first, last
    )
    return warehouse.table(DAILY_FACT).read()


def weekly_fact_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_week: date | None = None,
    run_id: str | None = None,
    step_days: int = BACKFILL_STEP_DAYS,
) -> DataFrame:
    """Backfill all weekly loads, so that every date has a row, and return the fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    Backfill(warehouse, read_dated_events(spark, data_dir), run_id, step_days).weekly(
        first_week
    )
    return warehouse.table(DAILY_FACT).read()


def weekly_fact_compat(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_week: date | None = None,
) -> DataFrame:
    """Load all weeks with the legacy rule, keeping negative hours, to reconcile with old figures."""
    warehouse = Warehouse(spark, warehouse_dir)
    Backfill(warehouse, read_dated_events(spark, data_dir)).weekly(
        first_week, AttendanceRule.LEGACY_WEEKLY
    )
    return warehouse.table(DAILY_FACT).read()


def shared_fact_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    week_start: date = date(2026, 3, 15),
    rerun_dates: Sequence[date] = (date(2026, 3, 17), date(2026, 3, 21)),
) -> DataFrame:
    """Run all daily loads, a weekly load and the daily reruns in order on the shared fact table.

    Each date keeps the result of the last run that covered it. The weekly load and the reruns
    share one pass over the history.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    week = Period.week(week_start)
    Backfill(warehouse, read_dated_events(spark, data_dir)).daily(
        get_warehouse_period(spark).first
    )
    with Scratch(spark) as scratch:
        span = Period.spanning([*week.dates(), *rerun_dates])
        swipes = _read_swipes_for_period(warehouse, data_dir, span, scratch)
        reload_period(warehouse, swipes, week, AttendanceRule.WEEKLY)
        for day in rerun_dates:
            reload_period(warehouse, swipes, Period(day, day), AttendanceRule.DAILY)
    fact = warehouse.table(DAILY_FACT).read()
    return fact.select("badge_id", "date_id", "total_hours", "total_sessions")
