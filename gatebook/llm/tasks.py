"""Helpers for running NumPy code on Arrow batches inside Spark tasks, with bounded memory."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gatebook.llm.arrays import find_run_offsets
from gatebook.sources.scratch import Scratch

Batches = Iterable[pa.RecordBatch]

PACKAGE_DIR = Path(__file__).parents[1]
# Intermediate arrays are about 20x the size of the input text. This size keeps them cache-friendly.
SLICE_BYTES = 1 << 20
# Spark's default limit suits narrow rows. With long texts, each task holds several times that much.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    path.relative_to(PACKAGE_DIR.parent).as_posix(), path.read_bytes()
                )
        sc.addPyFile(Scratch(spark).add_file("gatebook-tasks.zip", buffer.getvalue()))
        _shipped_contexts.add(sc)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and set the Arrow batch size limit, unless one is already configured."""
    _ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Return unused Arrow pool memory to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Batches, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = find_run_offsets(np.cumsum(lengths, dtype=np.int64) // size)
        for start, stop in zip(offsets, offsets[1:]):
            yield batch.slice(start, stop - start)


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of Arrow batches."""

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        yield from work(batches)

    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work``, which returns a dict of columns, to each slice from ``slice_batches``."""

    def process_slices(batches: Batches) -> Batches:
        return (
            pa.record_batch(work(batch))
            for batch in slice_batches(batches, column, size)
        )

    return map_partitions(rows, process_slices, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Map each group to a dict of columns with ``work``. The caller must keep groups small."""
    _prepare_session(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(work(group.combine_chunks().to_batches()[0])), schema
    )


def sum_over_partitions(
    rows: DataFrame, work: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors of size ``length`` that ``work`` returns for each partition."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        values = work(batches).astype(float).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch({"place": indices, "value": values[indices]})

    partial_sums_df = map_partitions(
        rows, emit_nonzero_entries, "place long, value double"
    )
    indices, values = partial_sums_df.groupBy("place").sum("value").toArrow().columns
    total = np.zeros(length)
    total[indices.to_numpy()] = values.to_numpy()
    return total
