"""Popularity-based recommendations for cold-start users.

Every computation first aggregates by product. Spark partially aggregates before the shuffle, so a product with a
third of the ratings causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import DEFAULT_TOP_K
from aislewise.functions.dates import shift_days, year_month
from aislewise.functions.scores import ranking_order, is_finite
from aislewise.operators import catalogue
from aislewise.operators.ranking import rank_per_group, top_overall, top_per_group
from aislewise.operators.ratings import drop_null_ids

ALL_MONTHS = "all"
MIN_RATINGS = 10
TRAILING_DAYS = (1, 7, 30)
# A sketch of 2^13 hashes is exact up to that many users and has a standard error of 1.1% beyond.
_LOG_SKETCH_SIZE = 13


def popularity_order() -> list[Column]:
    return [F.desc("rating_count"), F.asc("product_id")]


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return each product's ``rating_count``, counting all rows regardless of user, score or timestamp."""
    return (
        _drop_null_product_ids(ratings)
        .groupBy("product_id")
        .agg(F.count("*").alias("rating_count"))
    )


def monthly_counts(ratings: DataFrame) -> DataFrame:
    """Return each product's ``rating_count`` per ``yearmonth``, excluding rows without a valid timestamp."""
    counts = (
        _drop_null_product_ids(ratings)
        .groupBy(_month(), "product_id")
        .agg(F.count("*").alias("rating_count"))
    )
    return counts.filter(F.isnotnull("yearmonth"))


def mean_scores(ratings: DataFrame) -> DataFrame:
    """Return each product's ``avg_score`` and ``rating_count``, using finite scores only."""
    valid_ratings = _drop_null_product_ids(ratings).filter(is_finite("score"))
    return valid_ratings.groupBy("product_id").agg(
        F.avg("score").alias("avg_score"), F.count("*").alias("rating_count")
    )


def aggregate_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute additive statistics per product for each ``yearmonth`` and the 'all' rollup in a single scan.

    ``rating_count`` counts every row; ``score_count`` and ``score_sum`` cover only finite scores.
    """
    finite_score = F.when(is_finite("score"), F.col("score"))
    monthly = _drop_null_product_ids(ratings).groupBy(_month(), "product_id")
    monthly = monthly.agg(
        F.count("*").alias("rating_count"),
        F.count(finite_score).alias("score_count"),
        F.sum(finite_score).alias("score_sum"),
    )
    return merge_rating_stats(_add_all_months_rows(monthly))


def merge_rating_stats(partial_stats: DataFrame) -> DataFrame:
    """Sum partial ``aggregate_rating_stats`` results by product and month."""
    totals = (
        F.sum(name).alias(name) for name in ("rating_count", "score_count", "score_sum")
    )
    return partial_stats.groupBy("yearmonth", "product_id").agg(*totals)


def with_mean_score(rating_stats: DataFrame) -> DataFrame:
    """Replace ``score_sum`` and ``score_count`` with ``avg_score``, which is null if there are no finite scores."""
    mean = F.try_divide("score_sum", "score_count").alias("avg_score")
    return rating_stats.select("yearmonth", "product_id", "rating_count", mean)


def most_rated(ratings: DataFrame, limit: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top products by all-time rating count."""
    return top_overall(rating_counts(ratings), popularity_order(), limit)


def most_rated_per_month(ratings: DataFrame, limit: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top products by rating count for each month."""
    return top_per_group(
        monthly_counts(ratings), "yearmonth", popularity_order(), limit
    )


def most_rated_per_category(
    ratings: DataFrame, products: DataFrame, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top products by rating count for each category."""
    counts = catalogue.category_members(products).join(
        rating_counts(ratings), "product_id"
    )
    ranked = top_per_group(counts, "category", popularity_order(), limit)
    return ranked.select("category", "product_id", "rating_count", "pos")


def top_by_mean_score(
    ratings: DataFrame, min_ratings: int = MIN_RATINGS, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top products by mean score among those with at least ``min_ratings`` finite scores."""
    eligible = mean_scores(ratings).filter(F.col("rating_count") >= min_ratings)
    return top_overall(eligible, ranking_order("product_id", "avg_score"), limit)


def rank_trailing_windows(
    ratings: DataFrame, as_of: int, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Rank all rated products by rating count within each trailing window ending at ``as_of`` (epoch seconds)."""
    end = F.lit(as_of).cast("bigint")
    rated_at = F.col("rated_at")
    recent = _drop_null_product_ids(ratings).filter(
        (rated_at >= shift_days(end, -max(window_days))) & (rated_at < end)
    )
    windows = recent.withColumn("window_days", F.explode(F.lit(list(window_days))))
    windows = windows.withColumn("window_start", shift_days(end, -F.col("window_days")))
    counts = (
        windows.filter(rated_at >= F.col("window_start"))
        .groupBy("window_days", "window_start", "product_id")
        .agg(F.count("*").alias("rating_count"))
    )
    return rank_per_group(
        counts,
        "window_days",
        popularity_order(),
        recent.select("product_id").distinct().count(),
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return each product's ``rating_count`` and approximate distinct user count per ``yearmonth`` and for 'all'.

    Theta sketches have a bounded size and depend only on the set of users, not on duplicates or row order.
    """
    count = F.count("*").alias("rating_count")
    sketch = F.theta_sketch_agg("user_id", _LOG_SKETCH_SIZE).alias("raters")
    monthly = drop_null_ids(ratings).groupBy(_month(), "product_id").agg(count, sketch)
    return (
        _add_all_months_rows(monthly)
        .groupBy("yearmonth", "product_id")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("raters", _LOG_SKETCH_SIZE)
            ).alias("rater_estimate"),
        )
    )


def _drop_null_product_ids(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.isnotnull("product_id"))


def _month() -> Column:
    return year_month(F.col("rated_at")).alias("yearmonth")


def _add_all_months_rows(monthly: DataFrame) -> DataFrame:
    exploded = monthly.withColumn(
        "yearmonth", F.explode(F.array("yearmonth", F.lit(ALL_MONTHS)))
    )
    return exploded.dropna(subset="yearmonth")
