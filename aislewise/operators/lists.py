"""Recommendation lists: converting between ``recs`` arrays and flat entries, and cleaning stored lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import HIGH_SCORE_THRESHOLD, DEFAULT_TOP_K, SIMILARITY_THRESHOLD
from aislewise.functions.reuse import evaluate_once
from aislewise.functions.scores import is_finite
from aislewise.limits import Limits, ensure_parallelism
from aislewise.operators import catalogue
from aislewise.operators.joins import lookup_join, union_by_name
from aislewise.operators.ranking import top_per_group
from aislewise.operators.ratings import rated_pairs, filter_scored_ratings
from aislewise.sources.scratch import materialize_with_size

ENTRY_FIELDS = ("product_id", "score")


def collect_lists(
    entries: DataFrame,
    *keys: str,
    order: str = "pos",
    fields: Sequence[str] = ENTRY_FIELDS,
) -> DataFrame:
    """Collect one ``recs`` array per group, by ascending ``order``. Use ``collect_paged_lists`` for unbounded lists."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(order, F.struct(*fields).alias("entry")))
    )
    return entries.groupBy(*keys).agg(sorted_entries["entry"].alias("recs"))


def collect_paged_lists(
    entries: DataFrame, key: str, fields: Sequence[str] = ENTRY_FIELDS
) -> DataFrame:
    """Like ``collect_lists``, but split long lists into one row per page, each with its ``first_pos``."""
    page_size = Limits.of(entries.sparkSession).products_per_shard
    paged = entries.withColumn("first_pos", F.expr(f"pos - (pos - 1) % {page_size}"))
    return collect_lists(paged, key, "first_pos", fields=fields)


def explode_lists(lists: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Explode ``recs`` into one row per entry with its ``pos``, aliasing the entry's product id as ``product_col``."""
    other_cols = [name for name in lists.columns if name not in ("recs", "first_pos")]
    fields = [
        f"entry.{name}"
        for name in lists.schema["recs"].dataType.elementType.names
        if name != "product_id"
    ]
    entries = lists.selectExpr(
        *other_cols, _first_pos_expr(lists), "posexplode(recs) AS (index, entry)"
    )
    return entries.selectExpr(
        *other_cols,
        f"entry.product_id AS {product_col}",
        *fields,
        "first_pos + index AS pos",
    )


def clean_similarity_lists(lists: DataFrame) -> DataFrame:
    """Filter and deduplicate stored similarity lists from any source, sorting by descending score, then ascending id.

    Self-references and entries with a null id or non-finite score are dropped, then the last entry for each product is
    kept. All steps are array operations within a row, so individual entries are never shuffled.
    """
    valid = (
        "filter(recs, e -> e.product_id != product_id AND abs(e.score) < double('inf'))"
    )
    sorted_by_product = f"sort_array(transform({valid}, (e, place) -> (e.product_id AS id, place, e.score AS score)))"
    deduplicated = (
        "filter(recs, (e, index) -> e.id IS DISTINCT FROM get(recs, index + 1).id)"
    )
    entry = "(e.id AS product_id, e.score AS score)"
    sorted_by_score = f"sort_array(transform({deduplicated}, e -> (-e.score, {entry} AS entry))).entry"
    df = ensure_parallelism(
        lists.filter("size(recs) > 0").selectExpr(
            "product_id", _first_pos_expr(lists), "recs"
        )
    )
    for step in (sorted_by_product, sorted_by_score):
        df = df.withColumn("recs", evaluate_once(F.expr(step)))
    return df


def similarity_edges(lists: DataFrame) -> DataFrame:
    """Clean and explode similarity lists into directed edges: ``product_id``, ``similar_id``, ``score`` and ``pos``."""
    return explode_lists(clean_similarity_lists(lists), "similar_id")


def prune_similarities(
    lists: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Clean similarity lists, keep the scores strictly above ``threshold``, and drop lists that become empty."""
    filtered_recs = F.filter("recs", lambda entry: entry["score"] > threshold)
    return (
        clean_similarity_lists(lists)
        .withColumn("recs", filtered_recs)
        .filter("size(recs) > 0")
    )


def build_product_cards(
    lists: DataFrame, products: DataFrame, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each list's top positive-score entries that are still in the catalogue, with their name and image."""
    cards = catalogue.deduplicate_products(products, ["product_name", "image_url"])
    cards = materialize_with_size(cards.withColumnRenamed("product_id", "similar_id"))
    edges = similarity_edges(lists).filter("score > 0").drop("pos")
    in_catalogue = lookup_join(
        edges,
        cards.bounding(cards.rows.select("similar_id")),
        "similar_id",
        "left_semi",
    )
    enriched = lookup_join(
        top_per_group(
            in_catalogue, "product_id", [F.desc("score"), "similar_id"], limit
        ),
        cards,
        "similar_id",
    )
    return enriched.select(
        "product_id", "similar_id", "score", "pos", "product_name", "image_url"
    )


def get_latest_updates(
    updates: DataFrame, sequence_col: str = "update_id"
) -> DataFrame:
    """Return each user's latest non-empty list by ``sequence_col``. An empty list never replaces a stored one."""
    return top_per_group(
        updates.filter(F.size("recs") > 0), "user_id", [F.desc(sequence_col)], 1
    ).drop("pos")


def clean_user_lists(
    lists: DataFrame, ratings: DataFrame, products: DataFrame
) -> DataFrame:
    """Remove invalid, duplicate, already rated and discontinued entries, keeping original positions in ``old_pos``."""
    entries = explode_lists(lists.select("user_id", "recs")).filter(is_finite("score"))
    in_catalogue = lookup_join(
        entries, catalogue.distinct_product_ids(products), "product_id", "left_semi"
    )
    deduplicated = in_catalogue.groupBy("user_id", "product_id").agg(
        F.min_by("score", "pos").alias("score"), F.min("pos").alias("old_pos")
    )
    unrated = deduplicated.join(
        rated_pairs(ratings), ["user_id", "product_id"], "left_anti"
    )
    return collect_lists(
        unrated, "user_id", order="old_pos", fields=[*ENTRY_FIELDS, "old_pos"]
    )


def compute_exposure(
    products: DataFrame,
    user_lists: DataFrame,
    similarity_lists: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Count the user lists, other products' similarity lists and ratings that reference each catalogue product."""
    recommended_ids = F.array_distinct("recs.product_id")
    ids_by_metric = {
        "catalogue_rows": products.select("product_id"),
        "user_list_count": user_lists.select(F.explode(recommended_ids)),
        "similarity_list_count": similarity_lists.select(
            F.explode(F.array_remove(recommended_ids, F.col("product_id")))
        ),
        "rating_count": ratings.select("product_id"),
    }
    combined = union_by_name(
        ids.toDF("product_id").withColumn(name, F.lit(True))
        for name, ids in ids_by_metric.items()
    )
    counts = combined.groupBy("product_id").agg(
        *(F.count(name).alias(name) for name in ids_by_metric)
    )
    return counts.filter("catalogue_rows > 0").drop("catalogue_rows")


def explain_recommendations(
    user_lists: DataFrame,
    ratings: DataFrame,
    similarity_lists: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    high_score: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Attribute each recommendation to a similar product that the user rated highly.

    Of the ``reason_count`` such products, ``reason_id`` has the highest ``weight`` (similarity times rating score).
    """
    keys = ["user_id", "product_id"]
    recommended = user_lists.select(
        "user_id", F.explode(F.array_distinct("recs.product_id")).alias("product_id")
    )
    recommended = materialize_with_size(recommended.dropna())
    high_ratings = (
        filter_scored_ratings(ratings)
        .filter(F.col("score") > high_score)
        .withColumnRenamed("product_id", "reason_id")
    )
    high_ratings = high_ratings.groupBy("user_id", "reason_id").agg(
        F.max("score").alias("liking")
    )
    similarities = similarity_edges(similarity_lists).filter(F.col("score") > threshold)
    similarities = similarities.selectExpr(
        "product_id", "similar_id AS reason_id", "score AS sim"
    )

    candidates = lookup_join(
        high_ratings, recommended, "user_id", fan_out=DEFAULT_TOP_K, salt_by="reason_id"
    )
    matches = lookup_join(
        candidates, similarities, ["product_id", "reason_id"], salt_by="user_id"
    )
    top_reasons = (
        matches.withColumn("weight", F.expr("sim * liking"))
        .groupBy(*keys)
        .agg(
            F.expr("min_by(reason_id, (-weight, reason_id)) AS reason_id"),
            F.max("weight").alias("weight"),
            F.count("*").alias("reason_count"),
        )
    )
    return recommended.rows.join(top_reasons.hint("merge"), keys, "left").fillna(
        0, "reason_count"
    )


def _first_pos_expr(lists: DataFrame) -> str:
    return (
        "coalesce(first_pos, 1) AS first_pos"
        if "first_pos" in lists.columns
        else "1 AS first_pos"
    )
