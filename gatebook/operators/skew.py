"""Window functions and joins for skewed keys.

A shared badge can account for a third of all swipes, which a plain window by badge would sort in
one task. This module samples rows by hash as split points that divide each key's ordered rows
into slices. Hot keys get many split points and typical keys none, so slices stay small even when
rows cluster on one date or timestamp. Windows run per slice, with state carried across slice
boundaries. Sampling only affects how work is distributed: every row is processed, and the results
match those of the plain window.

All functions require non-null ``key_cols`` and ``order_cols``. The last order column should be
unique within a key, since rows that share its value cannot be spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatebook.functions.barriers import evaluate_once

ROWS_PER_SPLIT_POINT_SETTING = "spark.gatebook.rowsPerCut"
ROWS_PER_SPLIT_POINT = 4096
SPLIT_POINTS_PER_TASK = 32
# These cap every broadcast in this module, regardless of input size.
MAX_SPLIT_POINTS = 2**18 - 1
FILTER_SLOTS = 2**22
ROWS_PER_TASK_SETTING = "spark.gatebook.rowsPerTask"
ROWS_PER_TASK = 500_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the Spark session's configured number of shuffle partitions."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(df: DataFrame) -> int:
    """Return a partition count that bounds the rows per task. Triggers a count of ``df``."""
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    return max(df.count() // rows_per_task + 1, spark.sparkContext.defaultParallelism)


def _get_split_point_limit(df: DataFrame) -> int:
    return min(SPLIT_POINTS_PER_TASK * get_shuffle_partitions(df) - 1, MAX_SPLIT_POINTS)


def _sample_split_points(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sample up to ``_get_split_point_limit`` rows uniformly. Deterministic, even on retries."""
    # Scale the sampling interval with the partition count so the final selection fits in one task.
    default = max(ROWS_PER_SPLIT_POINT, get_shuffle_partitions(df))
    rows_per_split_point = int(
        df.sparkSession.conf.get(ROWS_PER_SPLIT_POINT_SETTING, str(default))
    )
    row_hash = F.shiftrightunsigned(F.xxhash64(*key_cols, order_cols[-1]), 1)
    sampled = df.select(*key_cols, *order_cols).filter(
        row_hash <= (2**63 - 1) // rows_per_split_point
    )
    return sampled.orderBy(row_hash, *key_cols, *order_cols).limit(
        _get_split_point_limit(df)
    )


def _assign_slices(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` (the key's split point count through the row), ``_is_cut`` and ``_is_split``."""
    split_points = _sample_split_points(df, key_cols, order_cols).groupBy(*key_cols)
    split_points = split_points.agg(
        F.sort_array(F.collect_set(F.struct(*order_cols))).alias("_cuts")
    )
    initial_cols = {"_position": F.struct(*order_cols), "_slice": F.lit(0)}
    sliced = df.join(F.broadcast(split_points), list(key_cols), "left").withColumns(
        initial_cols
    )
    sort_key = F.col("_position")
    slice_id = F.col("_slice")
    boundaries = F.col("_cuts")
    # Binary search over the sorted split points, with one projection per step so codegen applies.
    for bit in reversed(range(_get_split_point_limit(df).bit_length())):
        reached_boundary = F.get(boundaries, slice_id + (2**bit - 1)) <= sort_key
        sliced = sliced.withColumn(
            "_slice", F.when(reached_boundary, slice_id + 2**bit).otherwise(slice_id)
        )
    return sliced.select(
        *df.columns,
        "_slice",
        (F.get(boundaries, slice_id - 1) == sort_key).alias("_is_cut"),
        boundaries.isNotNull().alias("_is_split"),
    )


def _assign_joinable_slices(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    # If inlined into a join key, the binary search expression would triple in size at each step.
    return _assign_slices(df, key_cols, order_cols).withColumn(
        "_slice", evaluate_once(F.col("_slice"))
    )


def _slice_window(key_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    # Badge IDs share a common prefix, which slows sorting, so sort by a hash first.
    # Packing the hash and slice into one long lets that value resolve most comparisons.
    hash_and_slice = F.hash(*key_cols).cast("long") * (MAX_SPLIT_POINTS + 1) + F.col(
        "_slice"
    )
    return Window.partitionBy(hash_and_slice, *key_cols, "_slice").orderBy(*order_cols)


def _aggregate_slices(
    sliced: DataFrame, key_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Compute ``_total`` per slice of each split key, giving at most two rows per split point."""
    return (
        sliced.filter("_is_split")
        .groupBy(*key_cols, "_slice")
        .agg(agg_expr.alias("_total"))
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_lead(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    lead_cols: Sequence[str],
    slice_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``next_<column>`` from the key's next row, or null for its last row.

    Each split point starts a slice and is duplicated at the end of the previous one, so every
    row's successor is in the same slice and one shuffle is enough. If ``slice_col`` is given, the
    slice ID is kept under that name, and grouping by it and the key needs no further shuffle.
    ``num_partitions`` overrides the session's shuffle partition count.
    """
    slice_id = F.col("_slice")
    target_slices = F.when(F.col("_is_cut"), F.array(slice_id, slice_id - 1)).otherwise(
        F.array(slice_id)
    )
    overlapping = _assign_slices(df, key_cols, order_cols).select(
        *df.columns, F.posexplode(target_slices).alias("_copy", "_slice")
    )
    window = _slice_window(key_cols, order_cols)
    lead_exprs = {f"next_{column}": F.lead(column).over(window) for column in lead_cols}
    # Repartition before the window to keep its hash column out of the shuffle data.
    partition_cols = [*key_cols, "_slice"]
    shuffled = (
        overlapping.repartition(num_partitions, *partition_cols)
        if num_partitions
        else overlapping.repartition(*partition_cols)
    )
    paired = shuffled.withColumns(lead_exprs).filter("_copy = 0").drop("_copy")
    return (
        paired.withColumnRenamed("_slice", slice_col)
        if slice_col
        else paired.drop("_slice")
    )


def with_preceding_max(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the max ``value_col`` over the key's preceding rows, or null if none."""
    sliced = _assign_joinable_slices(df, key_cols, order_cols)
    key_window = Window.partitionBy(*key_cols).orderBy("_slice")
    preceding_maxima = _aggregate_slices(sliced, key_cols, F.max(value_col)).select(
        *key_cols,
        "_slice",
        F.max("_total").over(_preceding_frame(key_window)).alias("_carried"),
    )
    local_max = F.max(value_col).over(
        _preceding_frame(_slice_window(key_cols, order_cols))
    )
    return sliced.join(
        F.broadcast(preceding_maxima), [*key_cols, "_slice"], "left"
    ).select(*df.columns, F.greatest("_carried", local_max).alias(output_col))


def with_row_number(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position`` (1-based row number within the key) and ``key_rows`` (rows per key)."""
    sliced = _assign_joinable_slices(df, key_cols, order_cols)
    key_window = Window.partitionBy(*key_cols).orderBy("_slice")
    slice_offsets = _aggregate_slices(sliced, key_cols, F.count("*")).select(
        *key_cols,
        "_slice",
        F.sum("_total").over(_preceding_frame(key_window)).alias("_before"),
        F.sum("_total").over(_unbounded_frame(key_window)).alias("_all"),
    )
    window = _slice_window(key_cols, order_cols)
    return sliced.join(
        F.broadcast(slice_offsets), [*key_cols, "_slice"], "left"
    ).select(
        *df.columns,
        (F.zeroifnull("_before") + F.row_number().over(window)).alias("position"),
        F.coalesce("_all", F.count("*").over(_unbounded_frame(window))).alias(
            "key_rows"
        ),
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. May keep false positives."""
    slot = F.pmod(F.xxhash64(key_col), F.lit(FILTER_SLOTS))
    slots = keys_df.select(slot.alias("_slot")).distinct()
    return df.join(F.broadcast(slots), slot == F.col("_slot"), "left_semi")


def find_hot_keys(df: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """Return the keys to salt, each with a ``_salts`` count proportional to its row count."""
    return (
        _sample_split_points(df, key_cols, [id_col])
        .groupBy(*key_cols)
        .agg(F.count("*").alias("_salts"))
    )


def with_salt(df: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """Add a ``salt`` hashed from ``id_col`` for hot keys, or null for other keys."""
    joined = df.join(
        F.broadcast(find_hot_keys(df, key_cols, id_col)), list(key_cols), "left"
    )
    return joined.select(
        *df.columns, F.pmod(F.xxhash64(id_col), F.col("_salts")).alias("salt")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    how: str = "inner",
    busy: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` that may be too large to broadcast.

    Hot keys are salted by ``id_col``, and only their lookup rows are replicated. If ``df`` is
    expensive to compute, run ``find_hot_keys`` on its source table and pass the result as ``busy``.
    """
    busy = F.broadcast(find_hot_keys(df, key_cols, id_col) if busy is None else busy)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(busy, list(key_cols), "left").select(
        *df.columns, F.pmod(F.xxhash64(id_col), num_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(busy, list(key_cols), "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup, [*key_cols, "_salt"], how).drop("_salt")
