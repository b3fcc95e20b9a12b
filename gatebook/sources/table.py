"""Parquet tables whose writes can be retried after a failure. Assumes one writer per table.

All writes use native Spark modes: append, overwrite or dynamic partition overwrite.
"""

from __future__ import annotations

import logging
import secrets
from bisect import bisect
from collections.abc import Callable, Iterable
from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatebook.functions.dates import Period
from gatebook.operators.sieve import sieve
from gatebook.sources.folders import Folder
from gatebook.sources.schemas import BOOLEAN, schema
from gatebook.sources.scratch import COMPACT_PARQUET

log = logging.getLogger(__name__)

# The marker file Spark creates when a write is committed, and the option that enables it.
SUCCESS_FILE = "_SUCCESS"
MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# A merge compacts files averaging at most this many rows, and copies larger ones without a shuffle.
MIN_ROWS_PER_FILE = 8192


class UnfinishedTable(RuntimeError):
    """Raised when reading a table whose write never completed."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, unique key, partition column, surrogate key and sort order."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition: str | None = None
    id_column: str | None = None
    order: tuple[str, ...] = ()


class Table:
    """The table ``spec`` under ``parent``. Reads have no side effects; use ``open`` to write."""

    def __init__(self, parent: Folder, spec: TableSpec) -> None:
        self.spark = parent.spark
        self.spec = spec
        self.folder = parent / f"{spec.name}.parquet"
        self._stage = parent / f"{spec.name}.stage"
        # Each rewrite has a random ID, recorded in a marker after staging and after publishing.
        self._staged_marks = self._stage / "_complete"
        self._published_marks = parent / "finished_rewrites" / spec.name
        self._rebalances = True

    @classmethod
    def open(cls, parent: Folder, spec: TableSpec) -> Table:
        """Open the table, creating it if missing and completing any interrupted rewrite."""
        table = cls(parent, spec)
        table.folder.create()
        for rewrite_id in table._staged_marks.names():
            if not (table._published_marks / rewrite_id).exists():
                log.warning("Finishing an interrupted rewrite of %s", table.folder.path)
                table._publish(rewrite_id)
        return table

    def unshuffled(self) -> Table:
        """Return a copy that writes without rebalancing, for data already clustered by partition."""
        table = copy(self)
        table._rebalances = False
        return table

    def is_new(self) -> bool:
        """Return whether the table has no data files or partitions yet."""
        return self.folder.any_name() is None

    def partitions(self) -> set[str]:
        """Return the values of the existing partition directories as strings."""
        return {name.partition("=")[2] for name in self.folder.names()}

    def partitions_in(self, *periods: Period) -> set[str]:
        """Return the date or month partitions that may overlap any of ``periods``."""
        existing = sorted(self.partitions())
        matching = set()
        for period in periods:
            start, stop = (
                bisect(existing, str(day)) for day in (period.first, period.last)
            )
            matching.update(existing[max(start - 1, 0) : stop])
        return matching

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``, collecting one short string for each."""
        values_df = df.select(self.spec.partition).distinct()
        return {
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        }

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, files in other partitions are not listed."""
        reader = self.spark.read.schema(self.spec.schema)
        paths = [self.folder.path]
        if partitions is not None:
            reader = reader.option("basePath", self.folder.path)
            paths = [
                self._partition(value).path
                for value in sorted(self._existing(partitions))
            ]
        return (
            reader.parquet(*paths).select(*self.spec.schema.names)
            if paths
            else self._no_rows()
        )

    def read_finished(self) -> DataFrame:
        """Read a full-refresh table, raising if it has no ``_SUCCESS`` marker."""
        if not (self.folder / SUCCESS_FILE).exists():
            raise UnfinishedTable(
                f"{self.folder.path} is unfinished: run its load again"
            )
        return self.read()

    def insert_absent(self, df: DataFrame, among: DataFrame | None = None) -> None:
        """Append the rows whose key is not already in the table. Keys in ``df`` must be unique.

        If key conflicts can only occur in a known subset of the table, pass it as ``among``.
        """
        if not self.is_new() and (among is None or not among.isEmpty()):
            key_cols = list(self.spec.key)
            existing_df = self.read() if among is None else among
            # Semi join first so a small batch can be matched without shuffling the table.
            conflicts_df = existing_df.select(*key_cols).join(
                df.select(*key_cols), key_cols, "left_semi"
            )
            df = df.join(conflicts_df, key_cols, "left_anti")
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicate keys."""
        # Reusing an attempt ID would also commit files left behind by a killed append.
        attempt_id = secrets.randbelow(2**31)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.option(MARK_SUCCESS, True).mode("append").parquet(self.folder.path)
        log.info("Appended the new rows to %s", self.folder.path)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, keeping the old rows until all new rows are written."""
        if self.is_new() or not (self.folder / SUCCESS_FILE).exists():
            self._overwrite(df)
        elif self.spec.partition:
            self.replace_partitions(df, self.partitions())
        else:
            self._rewrite(df.withColumn("is_kept", F.lit(True)))

    def replace_partition(self, df: DataFrame, value: object) -> None:
        """Overwrite one partition without a shuffle. ``df`` may omit the partition column."""
        data_fields = [
            field for field in self.spec.schema if field.name != self.spec.partition
        ]
        writer = df.to(StructType(data_fields)).write.options(**COMPACT_PARQUET)
        writer.mode("overwrite").parquet(self._partition(value).path)
        log.info("Replaced %s", self._partition(value).path)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object]
    ) -> set[str]:
        """Overwrite ``partitions`` with ``df`` and return those that received rows.

        Spark's dynamic overwrite skips partitions that receive no rows. These still contain their
        old files afterwards, so they are truncated separately.
        """
        partitions = list(partitions)
        old_files = {
            value: self._partition(value).any_name()
            for value in self._existing(partitions)
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path)
        skipped = {
            value
            for value, file in old_files.items()
            if self._is_unchanged(value, file)
        }
        for value in skipped:
            self.replace_partition(self._no_rows(), value)
        log.info("Replaced %d partitions of %s", len(partitions), self.folder.path)
        return self._existing(partitions) - skipped

    def merge(self, upserts: DataFrame, removals: DataFrame | None = None) -> None:
        """Apply ``upserts`` and delete ``removals``, rewriting only the affected partitions.

        The result is written to a staging directory first. If the job fails while publishing it,
        the next ``open`` completes the publish, so unchanged rows cannot be lost. Unchanged rows
        are shuffled only if their files are small enough to be worth compacting.
        """
        if self.is_new():
            self.replace_all(upserts)
            return
        columns = self.spec.schema.names
        changes_df = upserts.select(*columns, F.lit(True).alias("is_kept"))
        if removals is not None:
            changes_df = changes_df.union(removals.select(*columns, F.lit(False)))
        affected_partitions = self.partitions_of(changes_df)
        existing_df = self.read(affected_partitions)
        if existing_df.count() <= MIN_ROWS_PER_FILE * len(existing_df.inputFiles()):
            self._rewrite(self._changed(existing_df, changes_df), affected_partitions)
            return
        candidates_df, unchanged_df = sieve(existing_df, changes_df, self.spec.key)
        updated_df = self._changed(candidates_df, changes_df).hint(
            "rebalance", self.spec.partition
        )
        merged_df = unchanged_df.withColumn("is_kept", F.lit(True)).unionByName(
            updated_df
        )
        self.unshuffled()._rewrite(merged_df, affected_partitions)

    def compact(
        self,
        partitions: Iterable[object],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the small files in ``partitions``, applying ``transform`` to their rows."""
        existing = self._existing(partitions)
        self._rewrite(
            transform(self.read(existing)).withColumn("is_kept", F.lit(True)), existing
        )

    def _changed(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(f"stored.{c}").eqNullSafe(F.col(f"change.{c}")) for c in self.spec.key
        ]
        unchanged_df = existing_df.alias("stored").join(
            changes_df.alias("change"), join_condition, "left_anti"
        )
        return unchanged_df.withColumn("is_kept", F.lit(True)).unionByName(changes_df)

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.option(MARK_SUCCESS, True).mode("overwrite").parquet(self.folder.path)
        log.info("Replaced %s", self.folder.path)

    def _rewrite(self, df: DataFrame, partitions: set[str] | None = None) -> None:
        if partitions is None or partitions:
            writer = df.to(self._staged_schema).write.options(**COMPACT_PARQUET)
            writer.mode("overwrite").parquet(self._stage.path)
            rewrite_id = secrets.token_hex(16)
            (self._staged_marks / rewrite_id).create()
            self._publish(rewrite_id, partitions)

    @property
    def _staged_schema(self) -> StructType:
        return schema(self.spec.schema, is_kept=BOOLEAN)

    def _publish(self, rewrite_id: str, partitions: set[str] | None = None) -> None:
        staged_df = self.spark.read.schema(self._staged_schema).parquet(
            self._stage.path
        )
        retained_df = staged_df.filter("is_kept")
        if self.spec.partition:
            self.replace_partitions(
                retained_df, partitions or self.partitions_of(staged_df)
            )
        else:
            self._overwrite(retained_df)
        (self._published_marks / rewrite_id).create()

    def _is_unchanged(self, value: str, old_file: str | None) -> bool:
        partition = self._partition(value)
        return (
            (partition / old_file).exists()
            if old_file
            else partition.any_name() is None
        )

    def _existing(self, partitions: Iterable[object]) -> set[str]:
        return self.partitions() & {str(value) for value in partitions}

    def _partition(self, value: object) -> Folder:
        return self.folder / f"{self.spec.partition}={value}"

    def _no_rows(self) -> DataFrame:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self.spec.schema
        ]
        return self.spark.range(0).select(*columns).filter(F.lit(False))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.spec.schema.names).to(self.spec.schema)
        if self.spec.partition is None:
            return (df.orderBy(*self.spec.order) if self.spec.order else df).write
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        df = df.hint("rebalance", self.spec.partition) if self._rebalances else df
        return df.write.options(**COMPACT_PARQUET).partitionBy(self.spec.partition)
