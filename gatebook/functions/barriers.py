"""Optimizer barriers that prevent Spark from duplicating an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated once.

    Spark inlines a regular column's full expression into every filter and join key that references
    it, but does not inline through a generator.
    """
    return F.explode(F.array(expr))
