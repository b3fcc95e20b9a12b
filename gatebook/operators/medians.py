"""Exact medians. Spark's built-in ``median`` holds a group's distinct values in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.operators.skew import with_row_number


def compute_exact_medians(
    df: DataFrame, key_col: str, measures: Sequence[str], id_col: str
) -> DataFrame:
    """Compute the median of each measure per ``key_col``, for groups of any size.

    Measures must be non-null and share one type. For an even count, the middle two are averaged.
    """
    unpivoted = df.select(
        key_col, id_col, F.posexplode(F.array(*measures)).alias("measure", "value")
    )
    numbered = with_row_number(unpivoted, [key_col, "measure"], ["value", id_col])
    middle_rows = numbered.filter(
        F.abs(2 * F.col("position") - F.col("key_rows") - 1) <= 1
    )
    return middle_rows.groupBy(key_col).agg(
        *(
            F.avg(F.when(F.col("measure") == index, F.col("value"))).alias(name)
            for index, name in enumerate(measures)
        )
    )
