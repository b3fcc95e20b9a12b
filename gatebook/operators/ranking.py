"""Top-N and bottom-N rankings with deterministic ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.times import micros_to_hours, sum_micros
from gatebook.operators.people import deduplicate_by_badge

DEFAULT_TOP_N = 10
DEFAULT_BOTTOM_N = 5


def rank_sort_keys(
    measure: str, tiebreakers: Sequence[str], lowest: bool = False
) -> list[Column]:
    """Return ascending sort keys that put the highest ``measure`` first, or last if ``lowest``.

    A null measure is treated as the lowest value. Nulls in ``tiebreakers`` sort last.
    """
    sort_keys = [F.col(measure)] if lowest else [F.isnull(measure), -F.col(measure)]
    for column in tiebreakers:
        sort_keys += [F.isnull(column), F.col(column)]
    return sort_keys


def rank_top_n(
    df: DataFrame,
    measure: str,
    tiebreakers: Sequence[str],
    n: int,
    lowest: bool = False,
) -> DataFrame:
    """Return the first ``n`` ranked rows, with their 1-based rank as ``place``.

    Each task keeps only its local top ``n``, so just ``n`` rows are collected for numbering.
    """
    sort_keys = rank_sort_keys(measure, tiebreakers, lowest)
    entry = F.struct(
        F.struct(*sort_keys).alias("rank"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*sort_keys)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("winners"))
        .select(F.posexplode("winners").alias("index", "winner"))
        .select((F.col("index") + 1).alias("place"), "winner.row.*")
    )


def sum_by_badge(df: DataFrame, *group_cols: Column) -> DataFrame:
    """Sum ``micros`` per badge and ``group_cols`` to avoid skew in downstream joins."""
    return df.groupBy("badge_id", *group_cols).agg(F.sum("micros").alias("micros"))


def sum_by_dimension(
    badge_totals: DataFrame, dimension: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum ``micros`` for a dimension's badges by ``group_cols``, which may come from either input."""
    matched = badge_totals.join(deduplicate_by_badge(dimension), "badge_id")
    return matched.groupBy(*group_cols).agg(sum_micros("micros").alias("micros"))


def rank_people(
    badge_totals: DataFrame,
    dimension: DataFrame,
    group_cols: Sequence[str],
    n: int,
    lowest: bool = False,
) -> DataFrame:
    """Rank a dimension's people by time attended, returning ``place``, ``group_cols`` and ``total_hours``.

    People with equal ``group_cols`` are combined; include ``badge_id`` to separate those sharing a name.
    """
    totals = sum_by_dimension(badge_totals, dimension, group_cols)
    ranked = rank_top_n(totals, "micros", group_cols, n, lowest)
    return ranked.select(
        "place", *group_cols, micros_to_hours("micros").alias("total_hours")
    )
