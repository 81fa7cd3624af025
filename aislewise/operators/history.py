"""User rating histories. Ratings are ordered by timestamp (nulls count as oldest), then product, then score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import RECENT_RATINGS
from aislewise.limits import Limits
from aislewise.operators.joins import lookup_join, union_by_name
from aislewise.operators.ranking import rank_per_group, top_per_group
from aislewise.operators.ratings import filter_scored_ratings
from aislewise.sources.scratch import materialize_with_size

TIME_ORDER = ("rated_at", "product_id", "score")


def get_recent_ratings(ratings: DataFrame, limit: int = RECENT_RATINGS) -> DataFrame:
    """Return each user's latest ``limit`` ratings, ranked newest first in ``pos``. Duplicates count separately."""
    return top_per_group(
        ratings, "user_id", [F.desc_nulls_last(name) for name in TIME_ORDER], limit
    )


def collect_recent_ratings(
    ratings: DataFrame, limit: int = RECENT_RATINGS
) -> DataFrame:
    """Aggregate each user's latest ``limit`` scored ratings into the array ``recent``, newest first."""
    recent = F.sort_array(F.collect_list(F.struct(*TIME_ORDER)), asc=False)
    return (
        get_recent_ratings(filter_scored_ratings(ratings), limit)
        .groupBy("user_id")
        .agg(recent.alias("recent"))
    )


def build_history_pages(
    ratings: DataFrame, page_length: int | None = None
) -> DataFrame:
    """Paginate each user's scored ratings, oldest first, into ``history`` arrays with a zero-based ``page`` number.

    A page holds up to ``page_length`` ratings, by default sized to fit one task. Nearly all users have a single page.
    Longer histories are sorted and aggregated across several tasks to handle skew.
    """
    scored_ratings = filter_scored_ratings(ratings)
    page_length = page_length or Limits.of(ratings.sparkSession).rows_per_key
    heavy_users = materialize_with_size(
        scored_ratings.groupBy("user_id").count().filter(F.col("count") > page_length)
    )
    paged = scored_ratings.withColumn("page", F.lit(0))
    if heavy_users.row_count:
        ranked = rank_per_group(
            lookup_join(scored_ratings, heavy_users, "user_id", "left_semi"),
            "user_id",
            TIME_ORDER,
        )
        ranked = ranked.withColumn("page", F.expr(f"int((pos - 1) div {page_length})"))
        paged = union_by_name(
            [lookup_join(paged, heavy_users, "user_id", "left_anti"), ranked]
        )
    sorted_ratings = F.sort_array(F.collect_list(F.struct(*TIME_ORDER)))
    history = F.transform(
        sorted_ratings,
        lambda r: F.struct(
            *(r[n].alias(n) for n in ("product_id", "score", "rated_at"))
        ),
    )
    return paged.groupBy("user_id", "page").agg(history.alias("history"))


def build_full_histories(ratings: DataFrame) -> DataFrame:
    """Merge the ``build_history_pages`` output into one row per user, with ``rating_count`` and ``product_count``.

    Each row must fit in memory. If a user may have tens of millions of ratings, use the pages directly.
    """
    pages = F.sort_array(F.collect_list(F.struct("page", "history")))
    histories = (
        build_history_pages(ratings)
        .groupBy("user_id")
        .agg(F.flatten(pages["history"]).alias("history"))
    )
    return histories.select(
        "user_id",
        "history",
        F.size("history").cast("bigint").alias("rating_count"),
        F.size(F.array_distinct("history.product_id"))
        .cast("bigint")
        .alias("product_count"),
    )
