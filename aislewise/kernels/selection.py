"""Filter and rank a tile's scores into recommendation lists, so that only selected pairs leave the task."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.arrays import concat_ranges

# Scores are compared at nine decimal places, so that floating-point summation order never breaks a tie.
SCORE_SCALE = 1e9
# Two scores that compare as equal differ by less than this.
TIE_MARGIN = 2 / SCORE_SCALE


@dataclass(frozen=True)
class SelectionCriteria:
    """Filtering, ranking and pagination options for each query's matches."""

    limit: int | None = None
    """Maximum matches per query, ranked by score descending, then id ascending. None means no limit."""
    above: float = 0.0
    """Exclusive lower bound on scores."""
    skip_own_id: bool = False
    """Whether to exclude self-matches, where the product id equals the query id."""
    greater_ids_only: bool = False
    """Whether to keep only ids greater than the query id, which deduplicates the pairs of a symmetric product."""
    ordered: bool = True
    """Whether to sort entries by descending score. Results without a limit are cheaper unsorted."""
    count_shared: bool = False
    """Whether to add a ``shared`` field with the number of keys that two sparse vectors have in common."""
    beyond_depth_above: float | None = None
    """If set, sparse queries have a ``depth`` column, and entries ranked beyond it must score strictly above this."""
    page_length: int | None = None
    """If set, a tile's lists are paginated into rows of at most this many entries, each with a ``first_pos``."""

    @property
    def keeps_full_lists(self) -> bool:
        """Whether lists are sorted by descending score and never truncated."""
        return self.ordered and self.limit is None and self.beyond_depth_above is None

    @property
    def schema(self) -> str:
        first_pos = "first_pos int, " if self.page_length else ""
        shared = ", shared: bigint" if self.count_shared else ""
        return f"id bigint, {first_pos}recs array<struct<product_id: bigint, score: double{shared}>>"


class Selector:
    """Applies selection criteria to a tile with ``query_ids`` as rows and ``products`` as columns, both sorted ids.

    A cell is identified by its flat index, ``row * len(products) + column``.
    """

    def __init__(
        self,
        selection: SelectionCriteria,
        query_ids: np.ndarray,
        products: np.ndarray,
        excluded: pa.Table | None,
        depths: np.ndarray | None = None,
    ):
        self.selection = selection
        self.owners = query_ids
        self.products = products
        self.depths = depths
        excluded_cells = [np.empty(0, np.int64)]
        if selection.skip_own_id:
            excluded_cells.append(self._cells(pa.array(query_ids), pa.array(query_ids)))
        if excluded is not None:
            excluded_cells.append(self._cells(excluded["id"], excluded["product_id"]))
        self.barred = np.sort(np.concatenate(excluded_cells))

    def from_rows(
        self, first_row: int, scores: np.ndarray, shared: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Build lists from complete, consecutive rows of the tile. Modifies ``scores`` in place."""
        first_cell = first_row * len(self.products)
        start, stop = np.searchsorted(
            self.barred, [first_cell, first_cell + scores.size]
        )
        np.put(scores, self.barred[start:stop] - first_cell, -np.inf)
        if self.selection.greater_ids_only:
            np.putmask(
                scores,
                self.products <= self.owners[first_row : first_row + len(scores), None],
                -np.inf,
            )
        if shared is not None and self.selection.above < 0:
            np.putmask(scores, shared == 0, -np.inf)
        cells = np.flatnonzero(scores > self._cutoffs(scores))
        return self._lists(cells + first_cell, cells, scores, shared)

    def from_strips(
        self, rows: range, column_blocks: Iterable[np.ndarray]
    ) -> pa.RecordBatch:
        """Build top-k lists for complete rows from left-to-right blocks of scores. Modifies the blocks in place.

        The smaller id wins a tie, so a full list only accepts scores from later blocks that beat its k-th score.
        """
        limit = self.selection.limit
        width = len(self.products)
        first_column = 0
        start, stop = np.searchsorted(
            self.barred, [rows.start * width, rows.stop * width]
        )
        excluded_rows, excluded_columns = np.divmod(
            self.barred[start:stop] - rows.start * width, width
        )
        cells = np.empty(0, np.int64)
        scores = np.empty(0)
        cutoffs = np.full(len(rows), float(self.selection.above))
        for block in column_blocks:
            columns = slice(first_column, first_column + block.shape[1])
            in_block = (excluded_columns >= columns.start) & (
                excluded_columns < columns.stop
            )
            block[
                excluded_rows[in_block], excluded_columns[in_block] - first_column
            ] = -np.inf
            if self.selection.greater_ids_only:
                np.putmask(
                    block, self.products[columns] <= self.owners[rows, None], -np.inf
                )
            candidates = np.flatnonzero(
                block > (cutoffs[:, None] if first_column else self._cutoffs(block))
            )
            candidate_rows, candidate_columns = np.divmod(candidates, block.shape[1])
            cells = np.append(
                cells, candidate_rows * width + candidate_columns + first_column
            )
            scores = np.append(scores, block.take(candidates))

            list_ids = cells // width
            by_list = np.argsort(list_ids, kind="stable")
            lengths = np.bincount(list_ids, minlength=len(rows))
            starts = np.cumsum(lengths) - lengths
            is_full = lengths >= limit
            order = by_list[_argsort_lists_desc(scores[by_list], starts, lengths)]
            cutoffs[is_full] = scores[order[starts[is_full] + limit - 1]]
            top_k = order[np.arange(len(order)) < np.repeat(starts + limit, lengths)]
            cells = cells[top_k]
            scores = scores[top_k]
            first_column = columns.stop
        return self._lists(
            cells + rows.start * width, np.arange(len(cells)), scores, None
        )

    def from_cells(
        self, cells: np.ndarray, scores: np.ndarray, shared: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Build lists from the non-zero cells of complete tile rows. ``cells`` must be sorted ascending."""
        start, stop = np.searchsorted(self.barred, [cells[0], cells[-1] + 1])
        selected = np.flatnonzero(
            (scores > self.selection.above) & ~np.isin(cells, self.barred[start:stop])
        )
        if self.selection.greater_ids_only:
            rows, columns = np.divmod(cells[selected], len(self.products))
            selected = selected[self.products[columns] > self.owners[rows]]
        return self._lists(cells[selected], selected, scores, shared)

    def from_part(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        """Build lists for ``rows`` from sorted ``columns`` covering all their matches. Modifies ``scores`` in place."""
        indices = np.flatnonzero(scores > self.floors(rows, columns, scores))
        local_rows, local_columns = np.divmod(indices, len(columns))
        return self._lists(
            rows[local_rows] * len(self.products) + columns[local_columns],
            indices,
            scores,
            None,
        )

    def floors(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> np.ndarray | float:
        """Compute each row's exclusive score cutoff from a sorted subset of columns. Modifies ``scores`` in place."""
        width = len(self.products)
        starts = self.barred.searchsorted(rows * width)
        counts = self.barred.searchsorted((rows + 1) * width) - starts
        excluded_columns = self.barred[concat_ranges(starts, counts)] % width
        indices = columns.searchsorted(excluded_columns)
        is_scored = np.append(columns, -1)[indices] == excluded_columns
        scores[
            np.repeat(np.arange(len(rows)), counts)[is_scored], indices[is_scored]
        ] = -np.inf
        return self._cutoffs(scores)

    def _cells(self, query_ids: pa.Array, products: pa.Array) -> np.ndarray:
        rows = pc.index_in(query_ids, pa.array(self.owners)).cast(pa.int64())
        cells = pc.add(
            pc.multiply(rows, len(self.products)),
            pc.index_in(products, pa.array(self.products)),
        )
        return np.asarray(cells.drop_null(), dtype=np.int64)

    def _cutoffs(self, scores: np.ndarray) -> np.ndarray | float:
        """Return an exclusive lower bound on each row's selected scores, to avoid sorting the other cells."""
        limit, (num_rows, width) = self.selection.limit, scores.shape
        if limit is None or width <= limit:
            return self.selection.above
        # The k-th largest column-group maximum is a lower bound on the k-th largest score in the row.
        num_groups = min(width, 8 * limit)
        maxima = (
            scores[:, : width - width % num_groups]
            .reshape(num_rows, -1, num_groups)
            .max(axis=1)
        )
        lower_bounds = np.partition(maxima, -limit, axis=1)[:, [-limit]]
        return np.fmax(
            np.nextafter(lower_bounds - TIE_MARGIN, -np.inf), self.selection.above
        )

    def _lists(
        self,
        cells: np.ndarray,
        indices: np.ndarray,
        scores: np.ndarray,
        shared: np.ndarray | None,
    ) -> pa.RecordBatch:
        """Group ``cells`` into per-query lists, reading their values at ``indices`` in ``scores`` and ``shared``."""
        rows, columns = np.divmod(cells, len(self.products))
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        lengths = np.diff(starts, append=len(rows))
        if self.selection.ordered:
            order = _argsort_lists_desc(scores.take(indices), starts, lengths)
            out_lengths = (
                lengths
                if self.selection.limit is None
                else np.minimum(lengths, self.selection.limit)
            )
            if self.depths is not None:
                num_above = np.add.reduceat(
                    scores.take(indices) > self.selection.beyond_depth_above, starts
                )
                out_lengths = np.minimum(
                    out_lengths, np.maximum(self.depths[rows[starts]], num_above)
                )
            if out_lengths is not lengths:
                order = order[
                    np.arange(len(rows)) < np.repeat(starts + out_lengths, lengths)
                ]
                lengths = out_lengths
            columns, indices = columns[order], indices[order]
        fields = {"product_id": self.products[columns], "score": scores.take(indices)}
        if shared is not None:
            fields["shared"] = shared.take(indices).astype(np.int64)
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        key_columns = {"id": self.owners[rows[starts]]}
        if self.selection.page_length:
            key_columns, lengths = _paginate(
                key_columns["id"], lengths, self.selection.page_length
            )
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.record_batch(
            key_columns | {"recs": pa.ListArray.from_arrays(offsets, entries)}
        )


def _paginate(
    ids: np.ndarray, lengths: np.ndarray, page_length: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Paginate lists of the given ``lengths``, returning the ``id`` and ``first_pos`` columns and the page lengths."""
    page_counts = -(-lengths // page_length)
    offsets = concat_ranges(np.zeros_like(page_counts), page_counts) * page_length
    key_columns = {
        "id": np.repeat(ids, page_counts),
        "first_pos": (offsets + 1).astype(np.int32),
    }
    return key_columns, np.minimum(
        np.repeat(lengths, page_counts) - offsets, page_length
    )


def _argsort_lists_desc(
    scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the indices that stably sort each of the consecutive lists by descending score."""
    list_ids = np.repeat(np.arange(len(starts)), lengths)
    rounded = np.rint(scores * SCORE_SCALE)
    max_score = rounded.max(initial=0)
    max_len = lengths.max(initial=1)
    span = max_score - rounded.min(initial=0) + 1
    if not (span < 2**53 and span * max_len * len(starts) < 2**62):
        return np.lexsort((-rounded, list_ids))
    # List id, score and position nearly always fit in one integer key, which sorts many times faster.
    offsets = np.repeat(starts, lengths)
    keys = (
        (list_ids * int(span) + (max_score - rounded).astype(np.int64)) * max_len
        + np.arange(len(scores))
        - offsets
    )
    return np.sort(keys) % max_len + offsets
