"""Load state of the daily fact table: the rule used for each date and the processed deliveries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from gatebook.functions.dates import Period
from gatebook.operators.facts import AttendanceRule
from gatebook.sources.warehouse import APPENDED_DELIVERIES, Warehouse

# Run IDs whose steps record the ordered load history, the start date and the processed deliveries.
LOADS = "fact_loads"
STARTS = "fact_starts"
COUNTED = "counted_deliveries"


class FactRecord:
    """Tracks the load state of a warehouse's daily fact table. Reads have no side effects."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def note_load(self, period: Period, rule: AttendanceRule) -> None:
        """Record that the dates in ``period`` were just loaded using ``rule``."""
        sequence_number = len(self._warehouse.finished_steps(LOADS))
        step = f"{sequence_number:09}.{rule.value}.{period.first}.{period.last}"
        self._warehouse.note_finished(LOADS, step)

    def note_start(self, start_date: date) -> None:
        """Record that the fact table has been built for all dates from ``start_date`` onward."""
        self._warehouse.note_finished(STARTS, str(start_date))

    def note_counted(self, deliveries: Iterable[str]) -> None:
        """Mark ``deliveries`` as loaded into the fact table."""
        for delivery in deliveries:
            self._warehouse.note_finished(COUNTED, delivery)

    def is_filled(self) -> bool:
        """Return whether the fact was built from stored swipes, so incremental repairs suffice."""
        return bool(self._warehouse.finished_steps(COUNTED))

    def uncounted(self) -> set[str]:
        """Return the deliveries that are in the event table but not yet in the fact table."""
        return self._warehouse.finished_steps(
            APPENDED_DELIVERIES
        ) - self._warehouse.finished_steps(COUNTED)

    def loaded_by(self, dates: Iterable[date]) -> dict[date, AttendanceRule | None]:
        """Map each date to the rule used in its latest load, or ``None`` if never loaded."""
        loads = [
            step.split(".")[1:]
            for step in sorted(self._warehouse.finished_steps(LOADS))
        ]
        return {
            day: next(
                (
                    AttendanceRule(rule)
                    for rule, start, end in reversed(loads)
                    if start <= str(day) <= end
                ),
                None,
            )
            for day in dates
        }

    def by_rule(self, dates: Iterable[date]) -> dict[AttendanceRule, list[date]]:
        """Group dates by the attendance rule that applies to them.

        Dates never loaded default to the daily rule, or are omitted if before the fact's start date.
        """
        start_date = min(self._warehouse.finished_steps(STARTS), default="")
        dates_by_rule = defaultdict(list)
        for day, rule in self.loaded_by(dates).items():
            if rule or str(day) >= start_date:
                dates_by_rule[rule or AttendanceRule.DAILY].append(day)
        return dict(dates_by_rule)
