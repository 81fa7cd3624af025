"""Transformations of the product catalogue, which may contain duplicate or conflicting rows per product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.text import split_categories
from aislewise.operators.joins import union_by_name

TEXT_COLUMNS = ("product_name", "image_url", "categories", "tags")


def distinct_product_ids(products: DataFrame) -> DataFrame:
    """Return the distinct product ids in the catalogue."""
    return products.select("product_id").distinct()


def deduplicate_products(
    products: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Keep each product's maximum row by ``columns`` (nulls lowest), so the result doesn't depend on row order."""
    return (
        products.groupBy("product_id")
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select("product_id", "row.*")
    )


def category_members(products: DataFrame) -> DataFrame:
    """Return the distinct (``category``, ``product_id``) pairs across all catalogue rows."""
    return products.select(
        F.explode(split_categories(F.col("categories"))).alias("category"), "product_id"
    ).distinct()


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming rows, returning one row per product with ``action`` 'added', 'replaced' or 'kept'.

    An incoming row overwrites all text columns. If a product has several, the one with the highest ``line_no`` is used.
    """
    combined = union_by_name(
        [
            existing.withColumn("incoming", F.lit(False)),
            incoming.withColumn("incoming", F.lit(True)),
        ]
    )
    merged = combined.groupBy("product_id").agg(
        F.max(F.struct("incoming", "line_no", *TEXT_COLUMNS)).alias("winner"),
        F.bool_and("incoming").alias("is_new"),
    )
    action = (
        F.when(F.col("is_new"), "added")
        .when(F.col("winner.incoming"), "replaced")
        .otherwise("kept")
    )
    return merged.select(
        "product_id",
        *(f"winner.{name}" for name in TEXT_COLUMNS),
        action.alias("action"),
    )
