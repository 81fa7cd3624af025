"""Plans for serving, cleaning, comparing and blending stored recommendation lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.defaults import SIMILARITY_THRESHOLD
from aislewise.jobs import serving
from aislewise.jobs.similarity import prune_similarities
from aislewise.operators import lists, neighbourhoods
from aislewise.plans.content import content_top_similar
from aislewise.plans.cooccurrence import item_cf_top_similar
from aislewise.plans.factors import factor_top_similar
from aislewise.plans.settings import STORED_RANK
from aislewise.sources import collections as c
from aislewise.sources.tables import open_store, read_table


def similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored similarity lists into one row per directed product pair."""
    return lists.similarity_edges(read_table(spark, data_dir, c.SIMILARITY_LISTS)).drop(
        "pos"
    )


def prune_similarity_lists(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Prune the stored similarity lists to entries above the online threshold and return them with their sizes."""
    store = open_store(spark, data_dir)
    prune_similarities(store, threshold)
    return store.read(c.PRUNED_LISTS).select(
        "product_id", "recs", F.size("recs").alias("list_size")
    )


def similar_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top 20 similar products that are still in the catalogue, with name and image."""
    return lists.build_product_cards(
        read_table(spark, data_dir, c.SIMILARITY_LISTS),
        read_table(spark, data_dir, c.PRODUCTS),
    )


def upsert_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates into the user lists and return the result."""
    store = open_store(spark, data_dir)
    serving.apply_list_updates(store, read_table(spark, data_dir, c.USER_LIST_UPDATES))
    return store.read(c.ONLINE_LISTS).select("user_id", "recs", "update_id")


def user_list_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rated and discontinued products from the user lists and return the rest with old and new positions."""
    store = open_store(spark, data_dir)
    serving.clean_online_lists(store)
    entries = lists.explode_lists(store.read(c.ONLINE_LISTS))
    return entries.selectExpr(
        "user_id", "product_id", "score", "old_places[pos - 1] AS old_pos", "pos"
    )


def recommendation_reasons(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find the liked product that contributes most to each stored recommendation, for a 'because you liked' label."""
    tables = (c.USER_LISTS, c.RATINGS, c.SIMILARITY_LISTS)
    return lists.explain_recommendations(
        *(read_table(spark, data_dir, table) for table in tables), threshold
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations and ratings per catalogue product to identify products with no exposure."""
    tables = (c.PRODUCTS, c.USER_LISTS, c.SIMILARITY_LISTS, c.RATINGS)
    return lists.compute_exposure(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def hybrid_similar_products(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    rank: int = STORED_RANK,
) -> DataFrame:
    """Return each product's top 20 neighbours by a blend of ``cf_score``, ``content_score`` and ``factor_score``."""
    sources = {
        "cf_score": item_cf_top_similar(spark, data_dir),
        "content_score": content_top_similar(spark, data_dir),
        "factor_score": factor_top_similar(spark, data_dir, rank),
    }
    return neighbourhoods.blend_similarities(sources, weights)


def similarity_drift(
    spark: SparkSession, data_dir: str, rank: int = STORED_RANK
) -> DataFrame:
    """Measure drift between each product's stored list and its top 20 neighbours under the stored factor model."""
    stored_lists = read_table(spark, data_dir, c.SIMILARITY_LISTS)
    return neighbourhoods.compute_drift(
        stored_lists, factor_top_similar(spark, data_dir, rank)
    )


def similarity_families(
    spark: SparkSession,
    data_dir: str,
    threshold: float = neighbourhoods.FAMILY_THRESHOLD,
) -> DataFrame:
    """Find product families: the connected components formed by similarity edges above ``threshold``."""
    return neighbourhoods.find_product_families(
        read_table(spark, data_dir, c.SIMILARITY_LISTS), threshold
    )
