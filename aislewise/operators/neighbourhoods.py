"""Comparing and blending product similarity lists, and grouping products into families."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import DEFAULT_TOP_K
from aislewise.functions.scores import ranking_order
from aislewise.operators.joins import lookup_join, union_by_name
from aislewise.operators.lists import similarity_edges
from aislewise.operators.ranking import top_per_group
from aislewise.sources.scratch import materialize, materialize_with_size

FAMILY_THRESHOLD = 0.75


def blend_similarities(
    sources: Mapping[str, DataFrame],
    weights: Mapping[str, float] | None = None,
    limit: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each product's top neighbours by weighted mean ``score`` across sources, with equal weights by default.

    Each source has ``product_id``, ``similar_id`` and ``score``, and becomes an output column with 0 for missing pairs.
    """
    weights = weights or dict.fromkeys(sources, 1.0)
    keys = ("product_id", "similar_id")
    entries = union_by_name(
        df.select(*keys, F.col("score").alias(name)) for name, df in sources.items()
    )
    pairs = entries.groupBy(*keys).agg(
        *(F.coalesce(F.max(name), F.lit(0.0)).alias(name) for name in sources)
    )
    score = sum(F.col(name) * weights[name] for name in sources) / sum(weights.values())
    return top_per_group(
        pairs.withColumn("score", score),
        "product_id",
        ranking_order("similar_id"),
        limit,
    )


def compute_drift(
    stored_lists: DataFrame, new_entries: DataFrame, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute the Jaccard ``overlap`` of each product's top positive-score stored neighbours with its new ones."""
    old_edges = similarity_edges(stored_lists).filter(
        (F.col("score") > 0) & (F.col("pos") <= limit)
    )
    old_edges = old_edges.selectExpr("product_id", "similar_id AS old")
    combined = union_by_name(
        [old_edges, new_entries.selectExpr("product_id", "similar_id AS new")]
    )
    neighbours = combined.groupBy("product_id").agg(
        F.collect_list("old").alias("old"), F.collect_list("new").alias("new")
    )
    sizes = neighbours.select(
        "product_id",
        F.size("old").alias("old_size"),
        F.size("new").alias("new_size"),
        F.size(F.array_intersect("old", "new")).alias("shared_count"),
    )
    return sizes.withColumn(
        "overlap", F.expr("shared_count / (old_size + new_size - shared_count)")
    )


def find_product_families(
    lists: DataFrame, threshold: float = FAMILY_THRESHOLD
) -> DataFrame:
    """Assign a ``family_id`` and ``family_size`` to every product that has a similarity list or an edge.

    Two products share an edge if their similarity in either direction is strictly above ``threshold``. A family is a
    connected component of that graph, identified by its smallest product id.
    """
    edges = (
        similarity_edges(lists)
        .filter(F.col("score") > threshold)
        .select("product_id", "similar_id")
    )
    components = connected_components(edges)
    assignments = [
        components,
        components.select("low", "low"),
        lists.select("product_id", "product_id"),
    ]
    members = union_by_name(df.toDF("product_id", "family_id") for df in assignments)
    members = materialize(
        members.groupBy("product_id").agg(F.min("family_id").alias("family_id"))
    )
    sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return lookup_join(members, sizes, "family_id").select(
        "product_id", "family_id", "family_size"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) of a two-column edge list to the smallest id in its component (``low``).

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The iteration count is roughly logarithmic
    in the longest path length, and the edge count never grows. Edges of high-degree nodes are aggregated and joined,
    never collected into adjacency lists.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    while True:
        distinct_edges = materialize_with_size(edges.filter("high != low").distinct())
        endpoints = distinct_edges.rows.selectExpr(
            "explode(array(high, low)) AS node", "low"
        )
        nodes = materialize_with_size(
            endpoints.groupBy("node").agg(
                F.min("low").alias("smallest"), F.count("*").alias("degree")
            )
        )
        if nodes.rows.filter("smallest < node AND degree > 1").isEmpty():
            return distinct_edges.rows

        # Large-star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        joined = lookup_join(
            distinct_edges.rows,
            nodes.bounding(nodes.rows.selectExpr("node AS low", "smallest")),
            "low",
        )
        edges = joined.selectExpr("high", "smallest AS low")
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        joined = lookup_join(
            edges,
            distinct_edges.bounding(
                edges.groupBy("high").agg(F.min("low").alias("smallest"))
            ),
            "high",
        )
        edges = joined.selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        )
