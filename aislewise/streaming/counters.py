"""Streaming jobs that maintain running counts and other aggregates.

None of them uses a watermark, because late messages must not be dropped. Aggregates that would cause unbounded state
growth in Spark are kept in the store instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.defaults import DEFAULT_TOP_K
from aislewise.jobs.similarity import add_to_cooccurrence_counts
from aislewise.operators import evaluation, popularity
from aislewise.operators.factors import FactorModel
from aislewise.operators.parsing import decode_messages
from aislewise.operators.ranking import top_per_group
from aislewise.sources import collections as c
from aislewise.sources.scratch import materialize_with_size
from aislewise.sources.store import Store
from aislewise.streaming.ingest import loaded_ratings
from aislewise.streaming.runner import (
    LIVE,
    RunConfig,
    start_stateful_stream,
    start_stream,
)

TRENDING_WINDOW = "1 hour"
TRENDING_SLIDE = "15 minutes"
# A product is hot (a heavy hitter) if it accounts for at least one in this many messages.
HOT_SHARE_DENOMINATOR = 1_000
# A frequent-items sketch overestimates by less than 3.5 * messages / counters: here a quarter of the hot threshold.
_COUNTERS_PER_HOT_PRODUCT = 14


def start_popularity(
    messages: DataFrame, store: Store, run: RunConfig = LIVE
) -> StreamingQuery:
    """Upsert the overall and monthly rating stats affected by each batch. A late rating updates its own month.

    On first start, the stats are bootstrapped from the stored ratings.
    """
    if not store.is_written(c.POPULARITY_FIGURES):
        store.write(
            c.POPULARITY_FIGURES,
            popularity.aggregate_rating_stats(loaded_ratings(store)),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = materialize_with_size(popularity.aggregate_rating_stats(batch_df))
        stored_stats = store.fetch(c.POPULARITY_FIGURES, batch_stats, before=batch_id)
        affected_stats = stored_stats.join(
            batch_stats.rows, ["yearmonth", "product_id"], "left_semi"
        )
        store.append(
            c.POPULARITY_FIGURES,
            batch_id,
            popularity.merge_rating_stats(affected_stats.unionByName(batch_stats.rows)),
        )

    return start_stream(
        decode_messages(messages).accepted, store, "popularity", write_batch, run
    )


def start_trending(
    messages: DataFrame,
    store: Store,
    window: str = TRENDING_WINDOW,
    slide: str = TRENDING_SLIDE,
    run: RunConfig = LIVE,
) -> StreamingQuery:
    """Count ratings per product in sliding windows over arrival time."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(F.window("arrived_at", window, slide), "product_id")
        counts = grouped.agg(F.count("*").alias("rating_count"))
        store.append(
            c.WINDOW_COUNTS,
            batch_id,
            counts.withColumn("window_start", F.unix_seconds("window.start")),
        )

    return start_stream(
        decode_messages(messages).accepted, store, "trending", write_batch, run
    )


def trending_products(store: Store, limit: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the most rated products per window. Filters on ``window_start`` are pushed down to the scan."""
    return top_per_group(
        store.read(c.WINDOW_COUNTS),
        "window_start",
        popularity.popularity_order(),
        limit,
    )


def start_cooccurrence(
    messages: DataFrame, store: Store, run: RunConfig = LIVE
) -> StreamingQuery:
    """Add each batch to the stored pair and product counts. Files may be ingested between runs of the stream."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_cooccurrence_counts(store, batch_df, f"stream/{batch_id}")

    return start_stream(
        decode_messages(messages).accepted, store, "cooccurrence", write_batch, run
    )


def start_error_monitor(
    messages: DataFrame, store: Store, rank: int, run: RunConfig = LIVE
) -> StreamingQuery:
    """Track the stored model's hourly coverage and prediction error on incoming ratings."""
    store.adopt(c.USER_FACTORS, c.PRODUCT_FACTORS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sized_batch = materialize_with_size(batch_df)
        model = FactorModel.of_stored(
            store.fetch(c.USER_FACTORS, sized_batch),
            store.fetch(c.PRODUCT_FACTORS, sized_batch),
            rank,
        )
        store.append(
            c.HOURLY_ERRORS,
            batch_id,
            evaluation.hourly_error_sums(model, sized_batch.rows),
        )

    return start_stream(
        decode_messages(messages).rows, store, "errors", write_batch, run
    )


def start_hot_estimates(
    messages: DataFrame,
    store: Store,
    one_in: int = HOT_SHARE_DENOMINATOR,
    run: RunConfig = LIVE,
) -> StreamingQuery:
    """Track the products with at least ``1 / one_in`` of all ratings, using a fixed-size frequent-items sketch.

    Each task builds a partial sketch, and the merged sketch is the query's only state. It never underestimates, so no
    hot product is missed.
    """
    sketch = F.expr(
        f"approx_top_k(product_id, {2 * one_in}, {_COUNTERS_PER_HOT_PRODUCT * one_in})"
    )
    totals = decode_messages(messages).accepted.agg(
        F.count("*").alias("total_count"), sketch.alias("estimates")
    )
    heavy_hitters = F.filter(
        "estimates", lambda estimate: estimate["count"] * one_in >= F.col("total_count")
    )
    return start_stateful_stream(
        totals.withColumn("estimates", heavy_hitters),
        store,
        c.HOT_ESTIMATES,
        "complete",
        run,
    )


def hot_estimates(store: Store) -> DataFrame:
    """Return the hot products with their ``count_estimate`` and the exact ``total_count`` of ratings."""
    return store.read(c.HOT_ESTIMATES).selectExpr(
        "inline(estimates) AS (product_id, count_estimate)", "total_count"
    )
