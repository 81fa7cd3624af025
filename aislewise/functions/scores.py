"""Validation, rounding and sort expressions for scores and similarities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.kernels.selection import SCORE_SCALE


def is_finite(number: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite. Spark sorts NaN above infinity, so one comparison covers both."""
    magnitude = F.abs(number)
    return magnitude.isNotNull() & (magnitude < float("inf"))


def round_score(score: Column | str) -> Column:
    """Round a score to nine decimal places, exactly matching the top-k selection kernels."""
    score = F.col(score) if isinstance(score, str) else score
    return F.rint(score * SCORE_SCALE) / SCORE_SCALE


def ranking_order(id_col: str, score_col: str = "score") -> list[Column]:
    """Return the sort order used by all computed rankings: rounded score descending, then id ascending."""
    return [round_score(score_col).desc(), F.col(id_col).asc()]
