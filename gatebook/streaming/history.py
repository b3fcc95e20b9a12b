"""Table-backed state for streams that pair swipes.

A late-arriving swipe can change the pairing of any stored swipe. Keying state by badge would put a
shared card's entire history into one task, so swipes are stored in a table partitioned by date.

Each batch has an *affected range* per badge, from the first affected date to the badge's next swipe
date after the batch. Only swipes in that range are paired again. The only input needed from earlier
dates is an overnight IN (an IN that was its badge's last swipe of a date), and these are stored in
a second, small table. That table and the output tables are partitioned by each row's *end date*, so
a batch neither reads nor rewrites anything that ends outside its affected range.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.dates import Period
from gatebook.functions.times import to_date
from gatebook.operators.repair import diff_by_key, split_upserts_and_deletes
from gatebook.operators.sessions import (
    OUT,
    SWIPE_COLUMNS,
    is_in,
    next_is_out,
    swipe_sort_key,
    pair_swipes,
)
from gatebook.operators.swiped_days import get_badge_days
from gatebook.sources import schemas
from gatebook.sources.folders import Folder
from gatebook.sources.schemas import DATE, TEXT, TIME, schema
from gatebook.sources.scratch import Scratch
from gatebook.sources.swipes import SwipeStore
from gatebook.sources.table import Table, TableSpec
from gatebook.sources.warehouse import EVENTS
from gatebook.streaming.runner import MicroBatch

OVERNIGHT_INS = TableSpec(
    "overnight_ins",
    schema(
        schemas.BADGE_EVENTS,
        next_event_time=TIME,
        next_event_type=TEXT,
        end_date=DATE,
        end_month=DATE,
    ),
    key=("event_id",),
    partition="end_month",
)


def _in_end_columns() -> dict[str, Column]:
    """Return an IN's end date and month, from its next swipe or ``date.max`` if there is none."""
    end_date = F.coalesce(to_date("next_event_time"), F.lit(date.max))
    return {"end_date": end_date, "end_month": F.trunc(end_date, "month")}


class AffectedRange:
    """Per-badge date range from the earliest given swipe to the next swipe date after the latest.

    Without a ``store`` of previously ingested swipes, the range is open-ended.
    """

    def __init__(
        self, scratch: Scratch, store: SwipeStore | None, *swipes: DataFrame
    ) -> None:
        self._scratch = scratch
        self._store = store
        self._swipes = reduce(
            DataFrame.union, (df.select("badge_id", "event_time") for df in swipes)
        )

    @cached_property
    def badges(self) -> DataFrame:
        """One row per badge with ``from_date``, ``until_date`` and the swipe ``dates`` to pair.

        ``dates`` includes one extra swipe date so the last IN in the range can find its next swipe.
        """
        event_date = to_date("event_time")
        spans = self._swipes.groupBy("badge_id").agg(
            F.min(event_date).alias("from_date"), F.max(event_date).alias("last_date")
        )
        if self._store is None:
            return self._scratch.save(spans.withColumn("until_date", F.lit(date.max)))
        spans = self._scratch.save(spans)
        index = self._store.index(
            since=spans.agg(F.min("from_date")).first()[0] or date.max
        )
        badge_days = (
            get_badge_days(index, spans)
            .join(spans, "badge_id")
            .filter("date_id >= from_date")
        )
        dates = F.sort_array(F.collect_list("date_id"))
        num_span_dates = F.count_if(F.col("date_id") <= F.col("last_date")).cast("int")
        badges = badge_days.groupBy("badge_id", "from_date").agg(
            F.ifnull(F.get(dates, num_span_dates), F.lit(date.max)).alias("until_date"),
            F.slice(dates, 1, num_span_dates + 2).alias("dates"),
        )
        return self._scratch.save(badges)

    @cached_property
    def periods(self) -> list[Period]:
        """The longest affected period for each distinct ``from_date``."""
        longest = self.badges.groupBy("from_date").agg(F.max("until_date"))
        return [Period(*row) for row in longest.collect()]

    def read(self, table: Table) -> DataFrame:
        """Read the partitions of ``table`` that overlap the affected range."""
        return table.read(table.partitions_in(*self.periods))

    def replace(self, table: Table, df: DataFrame, end_date_col: str) -> None:
        """Replace the rows whose ``end_date_col`` is in the range with those from ``df``."""
        if table.is_new():
            table.merge(df)
            return
        is_in_range = F.col(end_date_col).between(
            F.col("from_date"), F.col("until_date")
        )
        old_df, new_df = (
            side.join(self.badges, "badge_id")
            .filter(is_in_range)
            .select(*table.spec.schema.names)
            for side in (self.read(table), df)
        )
        # Include the partition column so a row that moves is deleted from its old partition.
        diff_keys = sorted({*table.spec.key, table.spec.partition})
        table.merge(
            *split_upserts_and_deletes(
                self._scratch.save(diff_by_key(old_df, new_df, diff_keys))
            )
        )


class SwipeHistory:
    """A stream's swipes up to and including ``batch``. Call ``add`` first and ``update`` last."""

    def __init__(self, state_folder: Folder, batch: MicroBatch) -> None:
        self.batch = batch
        self.swipes = Table.open(state_folder, EVENTS)
        self.overnight = Table.open(state_folder, OVERNIGHT_INS)
        self._is_first = self.swipes.is_new()
        self._store = SwipeStore(state_folder)
        self._batch_dates: set[str] = set()

    def add(self) -> None:
        """Append the batch's swipes, unless a previous attempt already stored them."""
        batch_df = self.batch.rows
        delivery = self.batch.delivery
        if self._is_first:
            self._store.append(batch_df, delivery)
            self._batch_dates = self.swipes.partitions()
        else:
            dates = self.swipes.partitions_of(
                batch_df.withColumn("event_date", to_date("event_time"))
            )
            self._store.append(batch_df, delivery, dates, among=self.swipes.read(dates))
            self._batch_dates = dates
        self._store.update_index()

    def today(self) -> date:
        """Return the latest event date across all stored swipes."""
        return max(map(date.fromisoformat, self.swipes.partitions()), default=date.min)

    def day_just_ended(self) -> DataFrame:
        """Return the swipes of the previous latest event date, if this batch advanced past it."""
        if self._is_first:
            return self.swipes.read([])
        recent_swipes = self.swipes.read(
            sorted(self.swipes.partitions())[-len(self._batch_dates) - 1 :]
        )
        prior_swipes = recent_swipes.filter(F.col("delivery") != self.batch.delivery)
        (previous_date,) = prior_swipes.agg(F.max("event_date")).first()
        return self.swipes.read(
            [] if previous_date == self.today() else [previous_date]
        )

    def reach(self, *extra_swipes: DataFrame) -> AffectedRange:
        """Return the affected range of the batch's swipes and any ``extra_swipes``."""
        store = None if self._is_first else self._store
        return AffectedRange(self.batch.scratch, store, self.batch.rows, *extra_swipes)

    def reach_of_sessions(self) -> AffectedRange:
        """Extend the batch's range back to the start of any session it completes or invalidates."""
        if self._is_first:
            return self.reach()
        first_swipes = self.batch.rows.groupBy("badge_id").agg(
            F.min(swipe_sort_key()).alias("first")
        )
        next_time = F.col("next_event_time")
        is_next_swipe = next_time.isNull() | (F.col("first.event_time") <= next_time)
        is_session = next_is_out() | (F.col("first.event_type") == OUT)
        open_ins = self._open_ins(self.reach()).join(first_swipes, "badge_id")
        return self.reach(open_ins.filter(is_next_swipe & is_session))

    def update(
        self,
        table: Table,
        affected_range: AffectedRange,
        transform: Callable[[DataFrame], DataFrame],
        end_date_col: str,
    ) -> None:
        """Re-pair INs ending in ``affected_range``, apply ``transform`` and merge into ``table``.

        The overnight INs are written last, so the batch can be retried after a failure at any point.
        """
        if not self._batch_dates:
            return
        paired = pair_swipes(self._swipes_within(affected_range))
        ins = self.batch.scratch.save(paired.filter(is_in())).withColumns(
            _in_end_columns()
        )
        affected_range.replace(table, transform(ins), end_date_col)
        overnight_ins = ins.filter(F.col("end_date") > to_date("event_time"))
        affected_range.replace(self.overnight, overnight_ins, "end_date")

    def _swipes_within(self, affected_range: AffectedRange) -> DataFrame:
        if self._is_first:
            return self.batch.rows
        swipes = self._store.on_days(
            affected_range.badges.selectExpr("badge_id", "explode(dates) date_id")
        )
        return self.batch.scratch.save(
            swipes.union(self._open_ins(affected_range).select(*SWIPE_COLUMNS))
        )

    def _open_ins(self, affected_range: AffectedRange) -> DataFrame:
        from_date = F.col("from_date")
        is_open = (to_date("event_time") < from_date) & (F.col("end_date") >= from_date)
        return (
            affected_range.read(self.overnight)
            .join(affected_range.badges, "badge_id")
            .filter(is_open)
        )
