"""DataFrame helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.operators.skew import salted_join, get_shuffle_partitions
from gatebook.sources.scratch import Scratch

# Broadcast tables with at most this many values to avoid a shuffle.
BROADCAST_VALUES = 2_000_000
SOURCE_BYTES_PER_FILE = 64 << 20


class ScratchDir(Scratch):
    """Scratch space that caps the output file count based on the estimated size of ``source_df``.

    This avoids writing thousands of small files for a modest corpus when the session has many
    shuffle partitions. A source of unknown size is treated as large.
    """

    def __init__(self, source_df: DataFrame) -> None:
        super().__init__(source_df.sparkSession)
        size_bytes = int(
            str(source_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        self._writers = max(size_bytes // SOURCE_BYTES_PER_FILE, parallelism)

    def save(self, df: DataFrame) -> DataFrame:
        """Save like ``Scratch.save``, capping the file count but not upstream parallelism."""
        needs_repartition = self._writers < get_shuffle_partitions(df)
        return super().save(df.repartition(self._writers) if needs_repartition else df)

    def save_numbered(self, df: DataFrame) -> DataFrame:
        """Add a unique ``row`` ID and save without repartitioning."""
        return super().save(df.withColumn("row", F.monotonically_increasing_id()))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, based on a hash of ``key``."""
    sample_hash = hash_uniform(key, F.lit("sample"))
    candidates = df.filter(sample_hash <= 1.1 * size / max(df.count(), 1))
    return candidates.orderBy(sample_hash).limit(size)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Keep rows with a 0 or 1 in ``label_col`` and return the maximum ``label`` per ``doc_id``."""
    valid_labels = labels.filter(F.col(label_col).cast("int").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` IDs with a 0 or 1 in ``label_col`` and return their rows and ``label``.

    An ID with conflicting labels is labelled 1.
    """
    valid_labels = get_valid_labels(labels, label_col)
    return df.join(F.broadcast(sample_by_hash(valid_labels, "doc_id", size)), "doc_id")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_col: str,
    how: str = "inner",
    width: int = 0,
) -> DataFrame:
    """Join ``df`` with a materialised lookup table, broadcasting it if it is small.

    The table's size is its row count times ``width``, the number of values per row (by default one
    per column). Larger tables use a shuffle join, with skewed keys salted by ``salt_col``.
    """
    if lookup_df.count() * (width or len(lookup_df.columns)) <= BROADCAST_VALUES:
        return df.join(F.broadcast(lookup_df), key, how)
    if salt_col == key:
        return df.join(lookup_df, key, how)
    return salted_join(df, lookup_df, [key], salt_col, how)
