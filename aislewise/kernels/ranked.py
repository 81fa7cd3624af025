"""Exact top-k search over sparse vectors with positive weights, without scoring every pair that shares a key.

A posting's *prefix norm* is the L2 norm of its vector restricted to its key and all more frequent keys. The dot product
of two vectors is at most the product of their prefix norms at their rarest shared key (Cauchy-Schwarz). Each posting
list is therefore scanned by descending prefix norm, stopping once that bound is too low for the query's top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from aislewise.kernels.arrays import concat_ranges, slice_by_cost
from aislewise.kernels.selection import TIE_MARGIN, SelectionCriteria, Selector
from aislewise.kernels.sparse import Postings, Shard

# Posting budget per query batch, and the fixed overhead added to each query's posting count.
_POSTINGS_AT_ONCE = 1 << 12
_POSTINGS_PER_QUERY = 16
# Postings read per key in the first step, growth factor per step, and maximum total postings read in one step.
_FIRST_STEP = 8
_STEP_GROWTH = 8
_MOST_PER_STEP = 1 << 19
_TERMS_AT_ONCE = 1 << 16
# Scoring one candidate individually costs as much as this many cells of a full score row.
_CELLS_PER_HOLDER = 16
# Prefix norms lie in [0, 1], so this spacing lets one sorted array order postings by key, then prefix norm descending.
_KEY_SPACING = 4.0
_REACH_SLACK = 1e-6


class RankedShard(Shard):
    """A shard of vectors with L2 norm at most 1, for top-k selections that use neither key counts nor depths."""

    def __init__(self, selection: SelectionCriteria, corpus: pa.Table):
        super().__init__(selection, corpus)
        keys = np.repeat(np.arange(len(self.holders), dtype=np.int32), self.holders)
        self.rarity = np.argsort(np.argsort(-self.holders))
        self.lengths = np.bincount(self.vectors)
        self.first_term = np.cumsum(self.lengths) - self.lengths
        order = self._commonest_first(self.vectors, keys)
        self.term_keys, self.term_weights = keys[order], self.weights[order]
        self.ranks = keys * _KEY_SPACING
        self.ranks[order] -= _prefix_norms(self.term_weights, self.lengths)
        order = np.argsort(self.ranks)
        self.ranks.sort()
        self.vectors, self.weights = self.vectors[order], self.weights[order]

    def _lists(
        self, left: Postings, excluded: pa.Table | None, depths: np.ndarray | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield top-k lists, falling back to a full shard scan for oversized queries or when pruning is ineffective."""
        needs_full_scan = np.bincount(left.vectors) > _POSTINGS_AT_ONCE
        queries = left.of(~needs_full_scan)
        query_indices = np.flatnonzero(~needs_full_scan)
        selector = Selector(self.selection, queries.ids, self.ids, excluded)
        lengths = np.bincount(queries.vectors)
        order = self._commonest_first(queries.vectors, queries.keys)
        offsets = np.append(0, np.cumsum(lengths))
        key_to_column = np.zeros(len(self.holders), np.int32)
        results = []
        for rows in slice_by_cost(lengths + _POSTINGS_PER_QUERY, _POSTINGS_AT_ONCE):
            indices = order[offsets[rows.start] : offsets[rows.stop]]
            batch = Postings(
                queries.ids[rows],
                queries.vectors[indices] - rows.start,
                queries.keys[indices],
                queries.weights[indices],
            )
            key_to_column[batch.keys] = np.arange(len(indices)) + 1
            top_k, needs_full_scan[query_indices[rows]] = self._search(
                batch, key_to_column, selector, rows.start
            )
            key_to_column[batch.keys] = 0
            results.append(top_k)
        if results:
            yield pa.concat_batches(results)
        if needs_full_scan.any():
            yield from super()._lists(left.of(needs_full_scan), excluded, depths)

    def _search(
        self,
        batch: Postings,
        key_to_column: np.ndarray,
        selector: Selector,
        row_offset: int,
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the top-k lists for a query batch and a mask of the queries that need a full scan instead.

        ``key_to_column`` maps the batch's keys to column indices starting at 1, and all other keys to 0.
        """
        num_queries = len(batch.ids)
        corpus_size = len(self.ids)
        query_matrix = np.zeros((num_queries, len(batch.keys) + 1))
        query_matrix[batch.vectors, key_to_column[batch.keys]] = batch.weights
        prefix_norms = _prefix_norms(batch.weights, np.bincount(batch.vectors))
        cursors = self.first_holder[batch.keys]
        remaining = self.holders[batch.keys]
        thresholds = np.full(num_queries, float(self.selection.above))
        needs_full_scan = np.zeros(num_queries, bool)
        cells = np.empty(0, np.int64)
        scores = np.empty(0)
        step = _FIRST_STEP
        while remaining.any():
            counts = np.minimum(
                remaining, min(step, _MOST_PER_STEP // np.count_nonzero(remaining))
            )
            new_cells = np.sort(
                np.repeat(batch.vectors * corpus_size, counts)
                + self.vectors[concat_ranges(cursors, counts)]
            )
            new_cells = new_cells[np.diff(new_cells, prepend=-1) > 0]
            cells, unique_indices = np.unique(
                np.append(cells, new_cells), return_index=True
            )
            scores = np.append(
                scores, self._scores(query_matrix, key_to_column, new_cells)
            )[unique_indices]
            top_k = selector.from_cells(cells + row_offset * corpus_size, scores)

            offsets = np.asarray(top_k["recs"].offsets)
            is_full = np.diff(offsets) == self.selection.limit
            kth_scores = np.asarray(top_k["recs"].values.field("score"))[
                offsets[1:][is_full] - 1
            ]
            thresholds[batch.ids.searchsorted(np.asarray(top_k["id"])[is_full])] = (
                kth_scores - TIE_MARGIN
            )
            meets_threshold = scores >= thresholds[cells // corpus_size]
            cells = cells[meets_threshold]
            scores = scores[meets_threshold]
            cursors = cursors + counts

            min_prefix_norms = (
                np.clip(thresholds[batch.vectors] / prefix_norms, 0, _KEY_SPACING / 2)
                - _REACH_SLACK
            )
            remaining = np.maximum(
                self.ranks.searchsorted(batch.keys * _KEY_SPACING - min_prefix_norms)
                - cursors,
                0,
            )
            if step > self.selection.limit * _STEP_GROWTH:
                needs_full_scan |= (
                    np.bincount(batch.vectors, remaining) * _CELLS_PER_HOLDER
                    > corpus_size
                )
                remaining[needs_full_scan[batch.vectors]] = 0
            step = min(step * _STEP_GROWTH, _MOST_PER_STEP)
        return (
            top_k.filter(~needs_full_scan[batch.ids.searchsorted(top_k["id"])]),
            needs_full_scan,
        )

    def _scores(
        self, query_matrix: np.ndarray, key_to_column: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Compute the full dot product for each cell. ``key_to_column`` locates each key's weight in ``query_matrix``."""
        (rows, columns), scores = np.divmod(cells, len(self.ids)), np.empty(len(cells))
        lengths = self.lengths[columns]
        for chunk in slice_by_cost(lengths, _TERMS_AT_ONCE):
            counts = lengths[chunk]
            indices = concat_ranges(self.first_term[columns[chunk]], counts)
            row_starts = np.repeat(rows[chunk] * query_matrix.shape[1], counts)
            terms = query_matrix.take(
                row_starts + key_to_column.take(self.term_keys.take(indices))
            ) * self.term_weights.take(indices)
            scores[chunk] = np.add.reduceat(terms, np.cumsum(counts) - counts)
        return scores

    def _commonest_first(self, vectors: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.argsort(
            vectors.astype(np.int64) * len(self.rarity) + self.rarity[keys]
        )


def _prefix_norms(weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the running L2 norm within each concatenated vector, rounded up to cover floating-point error."""
    cum_squares = np.append(0, np.cumsum(weights**2))
    tolerance = np.spacing(cum_squares[-1]) * (lengths.max() + 1)
    return np.sqrt(
        cum_squares[1:]
        - np.repeat(cum_squares[np.cumsum(lengths) - lengths], lengths)
        + tolerance
    )
