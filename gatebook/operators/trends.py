"""Aggregations of ``badge_months``: attendance in ``micros`` per badge, ``year`` and ``month``.

Sums ignore null durations and return null if all durations are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.functions.times import sum_micros
from gatebook.operators.people import build_teacher_lookup, with_role
from gatebook.operators.ranking import rank_sort_keys, sum_by_dimension

MONTH_KEY = ["year", "month"]
DEFAULT_TOP_NAMES = 5


def sum_by_month(badge_months: DataFrame) -> DataFrame:
    """Sum attendance time per month across all badges."""
    return badge_months.groupBy(*MONTH_KEY).agg(sum_micros("micros").alias("micros"))


def sum_by_role(badge_totals: DataFrame, teachers: DataFrame) -> DataFrame:
    """Sum attendance time per ``role``. Each badge counts toward exactly one role."""
    totals_with_role = with_role(badge_totals, build_teacher_lookup(teachers))
    return totals_with_role.groupBy("role").agg(sum_micros("micros").alias("micros"))


def get_monthly_totals_for_top_names(
    badge_months: DataFrame, dimension: DataFrame, top_n: int = DEFAULT_TOP_NAMES
) -> DataFrame:
    """Return monthly totals for the ``top_n`` non-null names by overall attendance time.

    Each name's monthly totals are collected into a small array to avoid a second pass.
    """
    monthly_totals = sum_by_dimension(
        badge_months, dimension, [*MONTH_KEY, "name"]
    ).filter(F.col("name").isNotNull())
    overall_totals = monthly_totals.groupBy("name").agg(
        F.zeroifnull(F.sum("micros")).alias("overall"),
        F.collect_list(F.struct(*MONTH_KEY, "micros")).alias("months"),
    )
    top_names = overall_totals.orderBy(*rank_sort_keys("overall", ["name"])).limit(
        top_n
    )
    return top_names.select("name", F.inline("months"))
