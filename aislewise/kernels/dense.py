"""Dot product kernels for a single tile of dense vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.arrays import to_matrix, to_vectors
from aislewise.kernels.bounds import select_with_pruning
from aislewise.kernels.selection import SCORE_SCALE, SelectionCriteria, Selector

# Approximate number of scores computed per slice, sized to fit in the CPU cache.
_SLICE_CELLS = 1 << 18
# Keep join batches small so each spans few keys, limiting dot products wasted on non-matching keys.
_JOINED_ROWS = 256
# Block size (queries by products) for scoring a wide shard.
_STRIP_ROWS, _STRIP_COLUMNS = 64, 1 << 13
# Approximate number of scores per pass over a wide shard when there is no limit, which requires full score rows.
_PASS_CELLS = 1 << 22


def dense_tile(
    selection: SelectionCriteria,
    queries: pa.Table,
    corpus: pa.Table,
    excluded: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's corpus matches, scored by dot product. Both tables have columns (``id``, ``features``)."""
    queries = queries.sort_by("id")
    corpus = corpus.sort_by("id")
    ids = np.asarray(corpus["id"])
    vectors = to_matrix(corpus["features"])
    queries = yield from select_with_pruning(selection, queries, ids, vectors, excluded)
    if not len(queries):
        return
    selector = Selector(selection, np.asarray(queries["id"]), ids, excluded)
    left = to_matrix(queries["features"])
    right = np.ascontiguousarray(vectors.T)
    batch_size = max(16, _SLICE_CELLS // len(corpus))
    for start in range(0, len(left), batch_size):
        yield selector.from_rows(start, left[start : start + batch_size] @ right)


class WideShard:
    """A shard of (``id``, ``features``) rows too large for one slice of scores. Requires an ordered selection."""

    def __init__(self, selection: SelectionCriteria, corpus: pa.Table):
        ids = np.asarray(corpus["id"])
        order = np.argsort(ids, kind="stable")
        self.selection = selection
        self.ids = ids[order]
        positions = np.argsort(order)
        # Fill the matrix chunk by chunk, since sorting the table would keep extra copies in memory.
        self.vectors = np.empty((len(ids), len(corpus["features"][0])))
        for chunk in filter(len, corpus["features"].chunks):
            chunk_positions, positions = np.split(positions, [len(chunk)])
            self.vectors[chunk_positions] = to_matrix(chunk)

    def __call__(
        self, queries: pa.Table, excluded: pa.Table | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Score the queries against this shard, yielding the same results as ``dense_tile``."""
        queries = yield from select_with_pruning(
            self.selection, queries.sort_by("id"), self.ids, self.vectors, excluded
        )
        if not len(queries):
            return
        selector = Selector(
            self.selection, np.asarray(queries["id"]), self.ids, excluded
        )
        select_matches = (
            self._full_lists if self.selection.limit is None else self._best_lists
        )
        yield from select_matches(selector, to_matrix(queries["features"]))

    def _full_lists(
        self, selector: Selector, left: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        rows_per_pass, rows_per_slice = (
            max(1, cells // len(self.ids)) for cells in (_PASS_CELLS, _SLICE_CELLS)
        )
        for start in range(0, len(left), rows_per_pass):
            scores = left[start : start + rows_per_pass] @ self.vectors.T
            for offset in range(0, len(scores), rows_per_slice):
                yield selector.from_rows(
                    start + offset, scores[offset : offset + rows_per_slice]
                )

    def _best_lists(
        self, selector: Selector, left: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        blocks = np.split(
            self.vectors, range(_STRIP_COLUMNS, len(self.ids), _STRIP_COLUMNS)
        )
        for start in range(0, len(left), _STRIP_ROWS):
            batch = left[start : start + _STRIP_ROWS]
            yield selector.from_strips(
                range(start, start + len(batch)), (batch @ block.T for block in blocks)
            )


def similarity_join(
    key: str,
    threshold: float,
    left: pa.Table,
    right: pa.Table,
    vectors: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Inner join on ``key``, keeping pairs whose ``features`` have a dot product ``sim`` above ``threshold``.

    If ``vectors`` is provided, ``features`` are looked up there instead, by matching its ``id`` to the left
    ``candidate`` and the right ``product_id``. Rows without a matching vector are dropped.
    """
    if vectors is None:
        matrix = np.vstack([to_matrix(left["features"]), to_matrix(right["features"])])
        left_indices, right_indices = map(
            pa.array, np.split(np.arange(len(matrix)), [len(left)])
        )
        left = left.drop_columns("features")
        right = right.drop_columns("features")
    elif len(vectors):
        matrix = to_matrix(vectors["features"])
        ids = vectors["id"].combine_chunks()
        left_indices = pc.index_in(left["candidate"], ids)
        right_indices = pc.index_in(right["product_id"], ids)
    else:
        return
    left, left_keys, left_indices = _sort_by_key(left, key, left_indices)
    right, right_keys, right_indices = _sort_by_key(right, key, right_indices)
    right = right.drop_columns(key)
    block_size = _SLICE_CELLS // _JOINED_ROWS
    for offset in range(0, len(left), _JOINED_ROWS):
        keys = left_keys[offset : offset + _JOINED_ROWS]
        batch = matrix[left_indices[offset : offset + _JOINED_ROWS]]
        right_end = right_keys.searchsorted(keys[-1], side="right")
        for start, stop in pairwise(
            [*range(right_keys.searchsorted(keys[0]), right_end, block_size), right_end]
        ):
            sims = batch @ matrix[right_indices[start:stop]].T
            is_similar = np.rint(sims * SCORE_SCALE) / SCORE_SCALE > threshold
            rows, columns = np.nonzero(
                is_similar & (keys[:, None] == right_keys[start:stop])
            )
            joined = [
                *left.take(rows + offset).columns,
                *right.take(columns + start).columns,
                sims[rows, columns],
            ]
            yield from pa.table(
                joined, [*left.column_names, *right.column_names, "sim"]
            ).to_batches()


def bind_vectors(
    join_fn: Callable[..., Iterator[pa.RecordBatch]], vectors: pa.Table
) -> Callable:
    """Bind ``vectors`` to a ``similarity_join`` for reuse across batches, making them contiguous only once."""
    return partial(join_fn, vectors=vectors.combine_chunks())


def rowwise_dot_products(
    ranks: Sequence[int], left: pa.Array, right: pa.Array
) -> pa.Array:
    """Compute one dot product per row and model. Each row concatenates model vectors of the given ``ranks``."""
    offsets = np.cumsum(ranks) - ranks
    return to_vectors(
        np.add.reduceat(to_matrix(left) * to_matrix(right), offsets, axis=1)
    )


def ring_products(reach: int, ring: pa.Table) -> pa.Table:
    """Compute each vector's dot products with the next ``reach`` vectors in ``seat`` order, wrapping around."""
    vectors = to_matrix(ring.sort_by("seat")["features"])
    shifts = range(1, min(reach, len(vectors) - 1) + 1)
    scores = [
        np.einsum("ij,ij->i", vectors, np.roll(vectors, shift, axis=0))
        for shift in shifts
    ]
    return pa.table({"score": np.array(scores, dtype=np.float64).ravel()})


def _sort_by_key(
    rows: pa.Table, key: str, vector_indices: pa.Array
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Drop rows with a null vector index and sort by ``key``. Return the rows, their keys and their vector indices."""
    rows = (
        rows.append_column("slot", vector_indices)
        .filter(vector_indices.is_valid())
        .sort_by(key)
        .combine_chunks()
    )
    return rows.drop_columns("slot"), np.asarray(rows[key]), np.asarray(rows["slot"])
