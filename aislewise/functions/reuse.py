"""Prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so filters and lambdas reuse its result instead of inlining it."""
    return F.explode(F.array(expr))
