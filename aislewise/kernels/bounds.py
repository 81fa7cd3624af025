"""Lossless candidate pruning for dense query vectors with similar directions.

For any axis, the dot product of two vectors is at most the product of their projections onto it plus the product of
their orthogonal norms. Scoring the products with the largest projections onto a query cluster's axis gives each query
a score threshold. Only products whose upper bound meets that threshold can be in the query's top k.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from aislewise.kernels.arrays import to_matrix
from aislewise.kernels.selection import SelectionCriteria, Selector

# Each cluster requires a full scan of the products, which only pays off with enough queries and products.
_LEAST_QUERIES = 32
_MOST_QUERIES = 768
_LEAST_PRODUCTS = 8_192
# Number of queries with similar score thresholds that share a candidate list.
_QUERIES_PER_LIST = 128
_SEEDS_PER_ENTRY = 32
_NUM_KNOTS = 6
_SLICE_CELLS = 1 << 19
# Pruning is ineffective when the ratio of a query's orthogonal norm to its projection exceeds this value.
_MAX_SLOPE = 0.5
# Gathering a larger fraction of the products costs more than scoring them all.
_MAX_CANDIDATE_FRACTION = 1 / 4
# Rounding tolerance for norms computed from a difference of squares, and limits that prevent underflow and overflow.
_SLACK, _SHORTEST, _LONGEST = 1e-6, 1e-100, 1e100


def select_with_pruning(
    selection: SelectionCriteria,
    queries: pa.Table,
    ids: np.ndarray,
    vectors: np.ndarray,
    excluded: pa.Table | None,
) -> Generator[pa.RecordBatch, None, pa.Table]:
    """Yield top-k lists for the queries where most ``vectors`` can be pruned, and return the remaining queries.

    Both ``queries`` and the product ``ids`` must be sorted by id.
    """
    num_seeds = (selection.limit or 0) * _SEEDS_PER_ENTRY
    can_prune = (
        selection.ordered
        and not selection.greater_ids_only
        and 0 < num_seeds <= _LEAST_PRODUCTS
    )
    if not can_prune or len(ids) < _LEAST_PRODUCTS or len(queries) < _LEAST_QUERIES:
        return queries
    left = to_matrix(queries["features"])
    query_norms = _safe_norms(left)
    norms = _safe_norms(vectors)
    selector = Selector(selection, np.asarray(queries["id"]), ids, excluded)
    is_pending = np.ones(len(left), bool)
    for rows, axis in _cluster_by_direction(left / query_norms[:, None]):
        query_proj = left[rows] @ axis
        query_orth = _orthogonal_norms(query_norms[rows], query_proj)
        is_aligned = query_orth < _MAX_SLOPE * query_proj
        if np.count_nonzero(is_aligned) < _LEAST_QUERIES:
            continue
        rows = rows[is_aligned]
        query_proj = query_proj[is_aligned]
        query_orth = query_orth[is_aligned]
        proj = vectors @ axis
        seed_indices = np.sort(np.argpartition(proj, -num_seeds)[-num_seeds:])
        thresholds = (
            np.ravel(
                selector.floors(
                    rows, seed_indices, left[rows] @ vectors[seed_indices].T
                )
            )
            / query_proj
        )
        orth = _orthogonal_norms(norms, proj)
        for members, columns in _find_candidates(
            thresholds, query_orth / query_proj, proj + _SLACK * norms, orth
        ):
            right = vectors[columns].T
            batch_size = max(1, _SLICE_CELLS // max(1, len(columns)))
            for batch_rows in np.split(
                rows[members], range(batch_size, len(members), batch_size)
            ):
                yield selector.from_part(batch_rows, columns, left[batch_rows] @ right)
                is_pending[batch_rows] = False
    return queries.filter(is_pending)


def _cluster_by_direction(
    directions: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cluster's row indices and unit centroid. Large clusters are bisected by their principal component."""
    pending = [np.flatnonzero(np.isfinite(directions[:, 0]))]
    while pending:
        rows = pending.pop()
        if len(rows) < _LEAST_QUERIES:
            continue
        cluster = directions[rows]
        centroid = cluster.mean(axis=0)
        if len(rows) > _MOST_QUERIES:
            sample = cluster[:: len(rows) // _MOST_QUERIES] - centroid
            principal_component = np.linalg.eigh(sample.T @ sample).eigenvectors[:, -1]
            pending += np.array_split(
                rows[np.argsort(cluster @ principal_component)], 2
            )
        elif (norm := np.linalg.norm(centroid)) > _SLACK:
            yield rows, centroid / norm


def _find_candidates(
    thresholds: np.ndarray,
    slopes: np.ndarray,
    projections: np.ndarray,
    orth_norms: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a cluster's query indices with their candidate products, skipping those with too many candidates.

    Thresholds and slopes refer to queries scaled to a projection of 1 onto the axis. The least selective queries are
    processed first, so candidates that only they need can be pruned from later batches.
    """
    columns = np.arange(len(projections))
    max_candidates = len(projections) * _MAX_CANDIDATE_FRACTION
    sample = np.sort(np.nan_to_num(orth_norms[:: len(orth_norms) // _NUM_KNOTS]))
    # A product with a NaN norm must get a NaN bound so it is never pruned, which requires at least two knots.
    knots = np.unique([0, *sample, np.fmax.reduce(orth_norms, initial=_SHORTEST)])
    # The minimum required projection is concave in the orthogonal norm, so linear interpolation never overestimates it.
    order = np.argsort(thresholds - slopes * np.median(sample))
    min_projections = thresholds[order, None] - slopes[order, None] * knots
    for start, stop in pairwise(
        [0, *range(_LEAST_QUERIES // 2, len(order), _QUERIES_PER_LIST), len(order)]
    ):
        candidates = np.flatnonzero(
            ~(
                projections
                < np.interp(orth_norms, knots, min_projections[start:].min(axis=0))
            )
        )
        columns = columns[candidates]
        projections = projections[candidates]
        orth_norms = orth_norms[candidates]
        if len(columns) <= max_candidates:
            yield order[start:stop], columns


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm, or NaN where it is too small or too large for a reliable bound."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.where((norms > _SHORTEST) & (norms < _LONGEST), norms, np.nan)


def _orthogonal_norms(norms: np.ndarray, projections: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((norms - projections) * (norms + projections), 0))
