"""Product popularity rankings (overall and by month, category and trailing window) and cold-start recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.scores import ranking_order
from aislewise.jobs.popularity import RANKINGS, rebuild_popularity
from aislewise.operators import cold_start, popularity
from aislewise.operators.joins import union_by_name
from aislewise.plans.settings import AS_OF
from aislewise.sources import collections as c
from aislewise.sources.tables import open_store, read_table


def popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three popularity collections and return their union."""
    return popularity_rankings(spark, data_dir).drop("pos")


def popularity_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the overall, monthly and mean-score rankings and return each rated product's stored positions."""
    store = open_store(spark, data_dir)
    rebuild_popularity(store)
    rankings = union_by_name(
        store.read(table).withColumn("collection", F.lit(table.name))
        for table in RANKINGS
    )
    rankings = rankings.fillna(popularity.ALL_MONTHS, "yearmonth")
    return rankings.select(
        "collection", "yearmonth", "product_id", "rating_count", "avg_score", "pos"
    )


def hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rated products, sorted by rating count."""
    return popularity.rating_counts(read_table(spark, data_dir, c.RATINGS)).orderBy(
        *popularity.popularity_order()
    )


def recent_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rating counts per product, sorted by month (latest first) and then by count."""
    counts = popularity.monthly_counts(read_table(spark, data_dir, c.RATINGS))
    return counts.orderBy(F.desc("yearmonth"), *popularity.popularity_order())


def high_score_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored products, sorted by mean score."""
    mean_scores = popularity.mean_scores(read_table(spark, data_dir, c.RATINGS))
    return mean_scores.orderBy(*ranking_order("product_id", "avg_score"))


def top_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by all-time rating count."""
    return popularity.most_rated(read_table(spark, data_dir, c.RATINGS))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by rating count for each month."""
    return popularity.most_rated_per_month(read_table(spark, data_dir, c.RATINGS))


def top_rated_products(
    spark: SparkSession, data_dir: str, min_ratings: int = popularity.MIN_RATINGS
) -> DataFrame:
    """Return the top 20 products by mean score among those with at least ``min_ratings`` ratings."""
    return popularity.top_by_mean_score(
        read_table(spark, data_dir, c.RATINGS), min_ratings
    )


def trailing_hot_products(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Rank products by rating count over the trailing 1, 7 and 30 days before ``as_of``."""
    return popularity.rank_trailing_windows(
        read_table(spark, data_dir, c.RATINGS), as_of
    )


def category_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by rating count for each category."""
    ratings = read_table(spark, data_dir, c.RATINGS)
    products = read_table(spark, data_dir, c.PRODUCTS)
    return popularity.most_rated_per_category(ratings, products)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each product, per month and overall."""
    return popularity.estimate_distinct_raters(read_table(spark, data_dir, c.RATINGS))


def cold_start_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 recommendations per known user, padding their personalised list with popular products."""
    return cold_start.filled_lists(
        read_table(spark, data_dir, c.RATINGS),
        read_table(spark, data_dir, c.USER_LISTS),
    )
