"""Approximate top-k dot-product search over nonzero dense vectors (``id``, ``features``).

Queries with similar directions have similar top products, so queries are clustered by direction. Each cluster gets a
candidate set of products that score highly against its centroid, and a query is scored only against its cluster's
candidates. Candidate thresholds are calibrated on each run using an exact search on a sample of the queries.
"""

from __future__ import annotations

from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.kernels.arrays import to_matrix, to_vectors
from aislewise.kernels.cones import shortlisted
from aislewise.kernels.selection import TIE_MARGIN, SelectionCriteria
from aislewise.limits import Limits
from aislewise.operators.search import cones
from aislewise.operators.search.dense import search_dense, cap_duplicate_vectors
from aislewise.operators.search.tiles import (
    explode_entries,
    merge_shard_entries,
    finalize_lists,
)
from aislewise.sources.scratch import SizedDataFrame, materialize, materialize_with_size

TARGET_RECALL = 0.96
# Large enough to estimate recall to within about 0.01.
_SAMPLED_QUERIES = 512
_MIN_QUERIES_PER_CLUSTER = 16


def search_approximate(
    queries: DataFrame | SizedDataFrame,
    corpus: DataFrame | SizedDataFrame,
    selection: SelectionCriteria,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return approximate top-k lists with recall close to ``target_recall``. The returned scores are exact."""
    queries = materialize_with_size(queries)
    corpus = cap_duplicate_vectors(materialize_with_size(corpus), selection)
    if not queries.row_count or not corpus.row_count:
        return search_dense(queries, corpus, selection)
    num_clusters = max(
        1,
        min(
            2 * isqrt(queries.row_count), queries.row_count // _MIN_QUERIES_PER_CLUSTER
        ),
    )
    centres = cones.fit_centroids(queries.rows, num_clusters)
    thresholds = _calibrate_thresholds(
        centres,
        cones.sample(queries.rows, _SAMPLED_QUERIES, "recall"),
        corpus,
        selection,
        target_recall,
    )
    clustered_queries = materialize(cones.assign_clusters(queries.rows, centres))
    candidates = materialize(
        cones.assign_clusters(corpus.rows, centres, partial(shortlisted, thresholds))
    )
    tile_lists = cones.search_within_clusters(clustered_queries, candidates, selection)
    if corpus.row_count <= Limits.of(tile_lists.sparkSession).products_per_shard:
        return finalize_lists(tile_lists)
    return merge_shard_entries(explode_entries(tile_lists), selection, corpus.row_count)


def _calibrate_thresholds(
    centres: np.ndarray,
    sample_queries: np.ndarray,
    corpus: SizedDataFrame,
    selection: SelectionCriteria,
    target_recall: float,
) -> np.ndarray:
    """Return the minimum score against each cluster's centroid for a product to become a candidate.

    Each threshold is the centroid's k-th best score minus a margin chosen to reach ``target_recall`` on the sample.
    """
    # When the queries are also the corpus, a sampled query matches itself, so fetch one extra entry.
    self_match_offset = int(selection.skip_own_id)
    ids = np.arange(-len(sample_queries), len(centres))
    vectors = np.vstack([sample_queries, centres])
    probes = pa.table({"id": ids, "features": to_vectors(vectors)})
    probes = SizedDataFrame(
        corpus.rows.sparkSession.createDataFrame(probes), probes.num_rows, probes.nbytes
    )
    exact_lists = materialize(
        search_dense(
            probes,
            corpus,
            SelectionCriteria(selection.limit + self_match_offset, -np.inf),
        )
    )

    kth_best = (
        exact_lists.filter("id >= 0")
        .groupBy("id")
        .agg(F.min(F.array_min("recs.score")).alias("score"))
    )
    kth_best = np.asarray(kth_best.toArrow().sort_by("id")["score"])
    ground_truth = exact_lists.filter("id < 0").withColumn(
        "recs", F.slice("recs", 1 + self_match_offset, selection.limit)
    )
    ground_truth = explode_entries(ground_truth).filter(
        F.col("score") > selection.above
    )
    matches = (
        corpus.rows.withColumnRenamed("id", "product_id")
        .join(F.broadcast(ground_truth), "product_id")
        .toArrow()
    )
    if not matches.num_rows:
        return kth_best - TIE_MARGIN
    cluster_ids = (sample_queries @ centres.T).argmax(axis=1)[np.asarray(matches["id"])]
    score_gaps = kth_best[cluster_ids] - np.einsum(
        "ij,ij->i", centres[cluster_ids], to_matrix(matches["features"])
    )
    return (
        kth_best
        - max(0.0, np.quantile(score_gaps, target_recall, method="higher"))
        - TIE_MARGIN
    )
