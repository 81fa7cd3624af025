"""Filtering, splitting, merging and validating ratings (``user_id``, ``product_id``, ``score``, ``rated_at``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import SEED
from aislewise.functions.dates import is_calendar_time, year_month
from aislewise.functions.scores import is_finite

RATING_COLUMNS = ("user_id", "product_id", "score", "rated_at")
TRAIN_FRACTION = 0.8
# Bounds of the rating scale.
LOWEST_SCORE, HIGHEST_SCORE = 0.5, 5.0
_SPLIT_BUCKETS = 1 << 30


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop ratings with a null user id or product id."""
    return ratings.filter(F.isnotnull("user_id") & F.isnotnull("product_id")).select(
        *RATING_COLUMNS
    )


def filter_scored_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with non-null ids and a finite score, as used by models and rating histories."""
    return drop_null_ids(ratings).filter(is_finite("score"))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs in the ratings, regardless of score."""
    return drop_null_ids(ratings).select("user_id", "product_id").distinct()


def count_ratings_by_entity(ratings: DataFrame) -> DataFrame:
    """Count scored ratings per user and per product, returning ``kind``, ``entity_id`` and ``rating_count``."""
    pairs = filter_scored_ratings(ratings).select(
        F.col("user_id").alias("user"), F.col("product_id").alias("product")
    )
    ids = pairs.unpivot([], ["user", "product"], "kind", "entity_id")
    return ids.groupBy("kind", "entity_id").agg(F.count("*").alias("rating_count"))


def with_random_split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the scored ratings with a ``split`` column of 'train' or 'test'.

    Rows are assigned by a hash of their values. The split is deterministic across runs, task retries and input
    partitioning, and duplicate rows cannot leak between the train and test sets.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *RATING_COLUMNS), F.lit(_SPLIT_BUCKETS))
    return filter_scored_ratings(ratings).withColumn(
        "split",
        F.when(bucket < train_fraction * _SPLIT_BUCKETS, "train").otherwise("test"),
    )


def split_by_time(ratings: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split ratings into those before ``cutoff`` (epoch seconds) and those at or after it, dropping null timestamps."""
    return ratings.filter(F.col("rated_at") < cutoff), ratings.filter(
        F.col("rated_at") >= cutoff
    )


def merge_latest_ratings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest rating per user and product, with its ``origin``, 'stored' or 'file'.

    Null timestamps sort as oldest. Ties are broken by the higher score, then in favour of the stored rating.
    """
    candidates = filter_scored_ratings(stored).withColumn("stored", F.lit(True))
    candidates = candidates.unionByName(
        filter_scored_ratings(incoming).withColumn("stored", F.lit(False))
    )
    latest_rating = F.max(F.struct("rated_at", "score", "stored")).alias("winner")
    origin = F.when(F.col("winner.stored"), "stored").otherwise("file").alias("origin")
    deduplicated = candidates.groupBy("user_id", "product_id").agg(latest_rating)
    return deduplicated.select(
        "user_id", "product_id", "winner.score", "winner.rated_at", origin
    )


def with_month(ratings: DataFrame) -> DataFrame:
    """Add ``yearmonth``, set to 'unknown' where the timestamp is null or invalid."""
    return ratings.withColumn(
        "yearmonth", F.coalesce(year_month(F.col("rated_at")), F.lit("unknown"))
    )


def monthly_summary(ratings: DataFrame) -> DataFrame:
    """Return the rating count, distinct user and product counts, and first and last timestamps per ``yearmonth``."""
    return ratings.groupBy("yearmonth").agg(
        F.count("*").alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def quality_report(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Report ``failed_rows`` and ``total_rows`` for each validation ``rule``.

    A single scan feeds progressively coarser aggregations (distinct rows, user-product pairs, products), so the
    catalogue is joined to one row per product.
    """
    score, row_count = F.col("score"), F.col("copies")
    row_rules = {
        "null_user": F.isnull("user_id"),
        "null_product": F.isnull("product_id"),
        "unusable_score": ~is_finite(score),
        "score_off_scale": is_finite(score)
        & ~score.between(LOWEST_SCORE, HIGHEST_SCORE),
        "unusable_time": ~is_calendar_time(F.col("rated_at")),
    }
    rules = [*row_rules, "repeated_row", "repeated_pair"]

    def sum_columns(*names: str) -> list[Column]:
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]

    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("copies"))
    pairs = distinct_rows.groupBy("user_id", "product_id").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(row_count - 1).alias("repeated_row"),
        F.when(
            F.isnotnull("user_id") & F.isnotnull("product_id"), F.sum(row_count) - 1
        ).alias("repeated_pair"),
        *(
            F.sum(F.when(is_violated, row_count)).alias(rule)
            for rule, is_violated in row_rules.items()
        ),
    )
    catalogue = products.select("product_id", F.lit(True).alias("known")).distinct()
    per_product = (
        pairs.groupBy("product_id")
        .agg(*sum_columns("total_rows", *rules))
        .join(catalogue, "product_id", "left")
    )
    unmatched_count = F.when(
        F.isnotnull("product_id") & F.isnull("known"), F.col("total_rows")
    )
    totals = per_product.withColumn("unknown_product", unmatched_count).agg(
        *sum_columns("total_rows", "unknown_product", *rules)
    )
    return totals.unpivot("total_rows", None, "rule", "failed_rows").select(
        "rule", "failed_rows", "total_rows"
    )
