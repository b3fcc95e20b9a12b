"""Key validation and surrogate id generation for the loads, since Parquet provides neither."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook.operators.skew import with_row_number

# Number of hash buckets for id generation. Each is numbered independently and their ids interleave.
ID_BUCKETS = 4096


class ConstraintViolation(ValueError):
    """Raised when rows violate a key or not-null constraint."""


def validate_ids(df: DataFrame, id_col: str, required: Sequence[str] = ()) -> None:
    """Raise unless ``id_col`` is unique and neither it nor any ``required`` column is null.

    Each valid row sets its id's bit in a 64-bit bitmap, whose bit count must equal its row count.
    Adjacent ids are usually stored together, so up to 64 rows are combined before the shuffle.
    """
    non_null_cols = [id_col, *required]
    is_complete = reduce(and_, map(F.isnotnull, non_null_cols))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_col, 64).cast("int")
    )
    id_ranges = df.groupBy((F.shiftright(id_col, 6) * 64).alias("first_id")).agg(
        (
            F.count("*") - F.bit_count(F.bit_or(F.when(is_complete, bit).otherwise(0)))
        ).alias("faults")
    )
    violations, first_id = (
        id_ranges.filter("faults > 0").agg(F.sum("faults"), F.min("first_id")).first()
    )
    if violations:
        hint = "" if first_id is None else f", first among the 64 ids from {first_id}"
        raise ConstraintViolation(
            f"{violations} rows repeat a {id_col} or lack one of {non_null_cols}{hint}"
        )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order, nulls first.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    other_cols = [
        column for column in df.columns if column not in (*key_cols, *order_by)
    ]
    first_rows = df.groupBy(*key_cols).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("_least")
    )
    return first_rows.select(*key_cols, "_least.*").select(*df.columns)


def find_duplicate_keys(
    existing: DataFrame, incoming: DataFrame, key_col: str
) -> DataFrame:
    """Return the non-null ``key_col`` values that occur more than once in the union of the inputs."""
    all_keys = existing.select(key_col, F.lit(True).alias("is_stored")).union(
        incoming.select(key_col, F.lit(False))
    )
    return (
        all_keys.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("incoming_rows"),
        )
        .filter("stored_rows + incoming_rows > 1")
    )


def compute_key_stats(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of ``row_count``, ``distinct_keys``, ``repeated_keys`` and ``null_key_rows``."""
    is_complete = reduce(and_, map(F.isnotnull, key_cols))
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
            F.zeroifnull(F.sum(F.when(~is_complete, F.col("count")))).alias(
                "null_key_rows"
            ),
        )
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the largest id in use, or 0 if there is none. New ids must exceed it."""
    return df.agg(F.max(id_col)).first()[0] or 0


def _hash_bucket(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(ID_BUCKETS))


def _id_from_position(position: Column, after: int) -> Column:
    return (position.cast("long") - 1) * ID_BUCKETS + F.col("_lane") + (after + 1)


def with_surrogate_ids(
    df: DataFrame, id_col: str, key_cols: Sequence[str], after: int = 0
) -> DataFrame:
    """Add distinct surrogate ids greater than ``after`` to rows that are unique on ``key_cols``.

    The ids are not contiguous. They depend only on the keys, so task retries assign the same ids.
    """
    position = F.row_number().over(Window.partitionBy("_lane").orderBy(*key_cols))
    bucketed = df.withColumn("_lane", _hash_bucket(key_cols))
    return bucketed.select(
        *df.columns, _id_from_position(position, after).alias(id_col)
    )


def with_ordered_surrogate_ids(
    df: DataFrame, id_col: str, group_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Like ``with_surrogate_ids``, but ids increase with ``order_by`` within each ``group_col``."""
    bucketed = df.withColumn("_lane", _hash_bucket([group_col]))
    numbered = with_row_number(bucketed, ["_lane"], [group_col, *order_by])
    return numbered.select(
        *df.columns, _id_from_position(F.col("position"), after).alias(id_col)
    )
