"""Clustering dense vectors (``id``, ``features``) by direction, and searching within each cluster (``cone``)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.defaults import SEED
from aislewise.kernels import cones as kernel
from aislewise.kernels.arrays import to_matrix
from aislewise.kernels.dense import dense_tile
from aislewise.kernels.selection import SelectionCriteria
from aislewise.limits import Limits, num_partitions_for
from aislewise.operators.search.tiles import Grid, map_tiles

# Bounds all per-cluster data that is collected or broadcast: the centroids take 13 MB at rank 100.
MAX_CLUSTERS = 16_384
_KMEANS_ITERATIONS = 2


def sample(vectors: DataFrame, size: int, salt: str) -> np.ndarray:
    """Sample up to ``size`` vectors by a salted hash of their id and return them as a matrix."""
    sampled = vectors.orderBy(F.xxhash64(F.lit(salt), F.lit(SEED), "id")).limit(size)
    return to_matrix(sampled.select("features").toArrow()["features"])


def fit_centroids(vectors: DataFrame, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` unit-length centroids with a few spherical k-means iterations over all vectors."""
    centres = _normalize_rows(
        sample(vectors, min(num_clusters, MAX_CLUSTERS), "centres")
    )
    for _ in range(_KMEANS_ITERATIONS):
        partial_sums = vectors.mapInArrow(
            partial(kernel.direction_sums, centres=centres),
            "cone int, total array<double>",
        )
        sums = (
            partial_sums.select("cone", F.posexplode("total"))
            .groupBy("cone", "pos")
            .agg(F.sum("col").alias("total"))
        )
        cluster_ids, dimensions, totals = map(np.asarray, sums.toArrow().columns)
        new_centres = np.zeros_like(centres)
        new_centres[cluster_ids, dimensions] = totals
        centres = _normalize_rows(
            np.where(new_centres.any(axis=1, keepdims=True), new_centres, centres)
        )
    return centres


def assign_clusters(
    vectors: DataFrame,
    centres: np.ndarray,
    choose: kernel.CandidateSelector = kernel.nearest,
) -> DataFrame:
    """Emit each row once per cluster selected by ``choose``, with the cluster id in ``cone``."""
    schema = StructType([*vectors.schema]).add("cone", "integer")
    return vectors.mapInArrow(
        partial(kernel.route, centres=centres, choose=choose), schema
    )


def search_within_clusters(
    queries: DataFrame, corpus: DataFrame, selection: SelectionCriteria
) -> DataFrame:
    """Return lists of matches that satisfy ``selection`` per query and shard, comparing only rows in the same cluster.

    Each cluster gets a tile grid scaled to its size, so large clusters are distributed across as many tasks as needed.
    """
    spark = queries.sparkSession
    limits = Limits.of(spark)
    sizes = queries.groupBy("cone").agg(F.count("*").alias("queries"))
    sizes = sizes.join(
        corpus.groupBy("cone").agg(F.count("*").alias("products")), "cone"
    ).toArrow()
    query_counts = np.asarray(sizes["queries"])
    product_counts = np.asarray(sizes["products"])

    block_size = min(
        limits.products_per_shard,
        num_partitions_for(query_counts.sum(), limits.parallelism),
    )
    blocks = -(-query_counts // block_size)
    shards = -(-product_counts // limits.products_per_shard)
    tile_offsets = np.cumsum(blocks * shards) - blocks * shards
    layout = pa.table(
        {
            "cone": sizes["cone"],
            "blocks": blocks,
            "shards": shards,
            "first_tile": tile_offsets,
        }
    )
    layout = F.broadcast(spark.createDataFrame(layout))
    grid = Grid(F.col("blocks"), F.col("shards"), F.col("first_tile"))
    replicated_row_count = query_counts @ shards + product_counts @ blocks

    return map_tiles(
        partial(dense_tile, selection),
        selection.schema,
        max(
            limits.parallelism,
            num_partitions_for(replicated_row_count, 2 * limits.products_per_shard),
        ),
        grid.place_queries(queries.join(layout, "cone")).select(
            "tile", "id", "features"
        ),
        grid.place_corpus(corpus.join(layout, "cone")).select("tile", "id", "features"),
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
