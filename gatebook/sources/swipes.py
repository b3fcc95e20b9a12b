"""Swipe event storage with an index for reading only the date partitions a job needs."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.functions.dates import Period
from gatebook.functions.times import to_date
from gatebook.operators.repair import prefilter_swipes_by_days, filter_swipes_by_days
from gatebook.operators.sessions import SWIPE_COLUMNS
from gatebook.operators.swiped_days import (
    BITMASK_COLUMNS,
    find_boundary_days,
    folded,
    build_swipe_index,
)
from gatebook.sources.folders import Folder
from gatebook.sources.schemas import DATE, LONG, TEXT, schema
from gatebook.sources.scratch import Scratch
from gatebook.sources.table import Table, TableSpec
from gatebook.sources.warehouse import EVENTS

SWIPED_DAYS = TableSpec(
    "swiped_days",
    schema(badge_id=TEXT, **dict.fromkeys(BITMASK_COLUMNS, LONG), month=DATE),
    partition="month",
)
ANY_DATE = "any"
APPENDS_PER_FOLD = 16


class SwipeStore:
    """Manage the event table under ``parent`` and its ``swiped_days`` index.

    Before each append, a write-ahead log entry records its delivery and dates. Appends are indexed
    later; until then readers compute the missing index rows, so a crash cannot cause stale reads.
    """

    def __init__(self, parent: Folder) -> None:
        self._parent = parent
        self._events = Table(parent, EVENTS)
        self._appends = parent / "appends" / "begun"
        self._indexed = parent / "appends" / "indexed"

    def append(
        self,
        events: DataFrame,
        delivery: str,
        dates: Iterable[object] = (ANY_DATE,),
        among: DataFrame | None = None,
    ) -> None:
        """Insert the ``events`` whose IDs are not already stored.

        All events must fall on ``dates``. If ``among`` is given, only those rows are checked for
        existing IDs.
        """
        log_entry = " ".join(map(str, dates)).encode()
        self._appends.add_file(f"{secrets.token_hex(8)}.{delivery}", log_entry)
        metadata_columns = {
            "delivery": F.lit(delivery),
            "event_date": to_date("event_time"),
        }
        Table.open(self._parent, EVENTS).insert_absent(
            events.withColumns(metadata_columns), among
        )

    def delivered(self, deliveries: Collection[str]) -> DataFrame:
        """Return the swipes ingested from the given deliveries."""
        appends = [
            name
            for name in self._appends.names()
            if _parse_delivery_name(name) in deliveries
        ]
        all_logged = set(map(_parse_delivery_name, appends)) == set(deliveries)
        events = self._events.read(self._dates_of(appends) if all_logged else None)
        return events.filter(F.col("delivery").isin(list(deliveries)))

    def has_index(self) -> bool:
        """Return whether the index has been initialized."""
        return self._indexed.any_name() is not None

    def update_index(self) -> None:
        """Index the appends made since the last update and periodically compact the index."""
        indexed_count, (appends, dates, new_rows) = (
            len(self._indexed.names()),
            self._unindexed(),
        )
        if appends:
            index_table = Table.open(self._parent, SWIPED_DAYS)
            index_table.append(new_rows)
            for name in appends:
                (self._indexed / name).create()
            if (
                indexed_count + len(appends)
            ) // APPENDS_PER_FOLD > indexed_count // APPENDS_PER_FOLD:
                index_table.compact({f"{day[:-2]}01" for day in dates}, folded)

    def index(self, since: date = date.min) -> DataFrame:
        """Return the index from the month of ``since`` onward, plus rows for unindexed appends."""
        index_table = Table(self._parent, SWIPED_DAYS)
        months = index_table.partitions_in(Period(since, date.max))
        return index_table.read(months).unionByName(self._unindexed()[2])

    def on_days(self, badge_days: DataFrame) -> DataFrame:
        """Return swipes for the materialized ``badge_days``, reading only their date partitions."""
        return filter_swipes_by_days(self._on_dates_of(badge_days), badge_days)

    def covering(self, badge_days: DataFrame) -> DataFrame:
        """Like ``on_days``, but avoids a shuffle and may return a few extra complete badge days."""
        return prefilter_swipes_by_days(self._on_dates_of(badge_days), badge_days)

    def around(self, period: Period, scratch: Scratch) -> DataFrame:
        """Return the period's swipes, plus those on any other date that complete its sessions."""
        boundary_swipes = self.on_days(
            scratch.save(find_boundary_days(self.index(), period))
        )
        return (
            self._events.read(period.dates())
            .select(*SWIPE_COLUMNS)
            .union(boundary_swipes)
        )

    def _on_dates_of(self, badge_days: DataFrame) -> DataFrame:
        return self._events.read(
            day for (day,) in badge_days.select("date_id").distinct().collect()
        )

    def _dates_of(self, appends: Iterable[str]) -> set[str]:
        dates = {
            day
            for name in appends
            for day in self._appends.read_file(name).decode().split()
        }
        return self._events.partitions() if ANY_DATE in dates else dates

    def _unindexed(self) -> tuple[set[str], set[str], DataFrame]:
        """Return the names, dates and index rows of the appends not yet indexed."""
        appends = self._appends.names() - self._indexed.names()
        if not self.has_index():
            return (
                appends | {"start"},
                self._events.partitions(),
                build_swipe_index(self._events.read()),
            )
        dates = self._dates_of(appends)
        deliveries = list(map(_parse_delivery_name, appends))
        events = self._events.read(dates).filter(F.col("delivery").isin(deliveries))
        return appends, dates, build_swipe_index(events)


def _parse_delivery_name(append: str) -> str:
    return append.partition(".")[2]
