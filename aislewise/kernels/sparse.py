"""Sparse matrix multiplication for one tile, with vectors given as postings (``id``, ``key``, ``weight``)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.arrays import (
    KeyIndex,
    factorise_ids,
    concat_ranges,
    slice_by_cost,
    to_single_list,
)
from aislewise.kernels.selection import SelectionCriteria, Selector
from aislewise.kernels.tiles import chunk_batches

# A tile is computed in slices of complete rows, each with about this many cells and terms.
_WORK_PER_SLICE = 1 << 19
# Cost of pairing two postings, measured in dense multiplications and in cells of a dense slice.
_MULTIPLICATIONS_PER_PAIR = 100
_CELLS_PER_PAIR = 30
_MAX_DENSE_CELLS = 1 << 24
# A dense product reads the shard's whole matrix, so a slice of wide rows may grow by this factor to fit this many rows.
_MIN_DENSE_ROWS = 8

_TermChunks = Iterator[tuple[np.ndarray, np.ndarray]]


class Postings(NamedTuple):
    """Query vectors in coordinate format: sorted ``ids``, and each posting's vector index, key index and weight."""

    ids: np.ndarray
    vectors: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    def of(self, query_mask: np.ndarray) -> Postings:
        """Return the postings of the queries selected by ``query_mask``, with their vectors reindexed."""
        mask = query_mask[self.vectors]
        new_indices = np.cumsum(query_mask) - 1
        return Postings(
            self.ids[query_mask],
            new_indices[self.vectors[mask]],
            self.keys[mask],
            self.weights[mask],
        )


def pack_by_key(postings: pa.Table) -> pa.Table:
    """Build a one-row inverted index: ``keys``, posting counts (``holders``), and key-ordered ``ids``/``weights``."""
    (ordered,) = postings.sort_by("key").combine_chunks().to_batches()
    runs = pc.run_end_encode(ordered["key"])
    posting_counts = pa.array(np.diff(runs.run_ends, prepend=0), pa.int32())
    columns = {
        "keys": runs.values,
        "holders": posting_counts,
        "ids": ordered["id"],
        "weights": ordered["weight"],
    }
    return pa.table(
        {"shard": ordered["shard"][:1]}
        | {name: to_single_list(values) for name, values in columns.items()}
    )


def pack_for_shards(queries: pa.Table, homes: pa.Table) -> Iterator[pa.RecordBatch]:
    """Route query postings to the shards that contain their key, as one row of arrays per ``shard`` and ``part``."""
    for routed in mark_homes(queries, homes):
        for shard, batch in _split_by_shard(
            routed, np.lexsort((routed["id"], routed["part"]))
        ):
            starts = np.flatnonzero(np.diff(batch["part"], prepend=-1))
            offsets, postings = np.append(starts, len(batch)).astype(
                np.int32
            ), batch.drop_columns("part")
            arrays = {
                f"{name}s": pa.ListArray.from_arrays(offsets, batch[name])
                for name in postings.column_names
            }
            yield pa.record_batch(
                {
                    "shard": np.full(len(starts), shard),
                    "part": batch["part"].take(starts),
                    **arrays,
                }
            )


def mark_homes(
    queries: pa.Table, homes: pa.Table, shards: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Add ``homes``, a bitmap of the shards that contain each posting's key, and drop postings that match no shard."""
    keys = pc.run_end_encode(homes["key"].combine_chunks().sort()).values
    shard_ids = np.asarray(homes["shard"])
    index = KeyIndex(keys)
    bits = np.zeros(
        (len(keys), (shards - 1 if shards else shard_ids.max()) // 8 + 1), np.uint8
    )
    cells = np.asarray(index.places_of(homes["key"])), shard_ids // 8
    np.bitwise_or.at(bits, cells, (1 << shard_ids % 8).astype(np.uint8))
    bitmaps = pa.Array.from_buffers(
        pa.binary(bits.shape[1]), len(keys), [None, pa.py_buffer(bits)]
    ).cast(pa.binary())
    key_indices = index.places_of(queries["key"])
    routed = queries.append_column("homes", pc.take(bitmaps, key_indices)).filter(
        key_indices.is_valid()
    )
    yield from filter(len, routed.combine_chunks().to_batches())


def compress_for_shards(
    most_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like ``pack_for_shards``, but compress each row's ``postings``. Expects ``mark_homes`` output sorted by id.

    A query's postings are contiguous, so each replicated posting costs little more than its delta-encoded key.
    """
    for chunk in filter(None, chunk_batches(filter(len, batches), most_rows)):
        routed = pa.concat_batches(chunk)
        order = pc.sort_indices(
            routed, [(name, "ascending") for name in ("part", "id", "key")]
        )
        for shard, batch in _split_by_shard(routed, np.asarray(order)):
            starts, postings = np.flatnonzero(
                np.diff(batch["part"], prepend=-1)
            ), batch.drop_columns("part")
            payloads = [
                _compress_postings(postings[start:stop])
                for start, stop in pairwise([*starts, len(batch)])
            ]
            key_columns = {
                "shard": np.full(len(starts), shard),
                "part": batch["part"].take(starts),
            }
            yield pa.record_batch(key_columns | {"postings": payloads})


def score_sparse_tile(
    selection: SelectionCriteria,
    queries: pa.Table,
    corpus: pa.Table,
    excluded: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Compute per-query lists of dot products between in-memory query postings and ``pack_by_key`` rows."""
    return Shard(selection, corpus)(queries, excluded)


class Shard:
    """An inverted index built from ``pack_by_key`` rows with disjoint keys, reusable across slices of queries."""

    def __init__(self, selection: SelectionCriteria, corpus: pa.Table):
        self.selection = selection
        # Copy the arrays, since a view would keep the entire source batch in memory.
        self.keys = KeyIndex(pa.concat_arrays(pc.list_flatten(corpus["keys"]).chunks))
        self.holders, self.weights = (
            np.concatenate(pc.list_flatten(corpus[name]).chunks)
            for name in ("holders", "weights")
        )
        self.first_holder = (np.cumsum(self.holders) - self.holders).astype(
            np.min_scalar_type(-len(self.weights))
        )
        self.ids, vectors = factorise_ids(pc.list_flatten(corpus["ids"]))
        self.vectors = vectors.astype(np.min_scalar_type(len(self.ids)))

    def __call__(
        self, queries: pa.Table, excluded: pa.Table | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield lists of dot products for complete queries, given as one posting per row or packed for this shard."""
        if "postings" in queries.column_names:
            queries = pa.Table.from_batches(
                _decompress_postings(payload.as_py()) for payload in queries["postings"]
            )
        elif "ids" in queries.column_names:
            queries = pa.table(
                {
                    name[:-1]: pc.list_flatten(queries[name])
                    for name in queries.column_names
                }
            )
        selection = self.selection
        key_indices = self.keys.places_of(queries["key"])
        queries = (
            queries.drop_columns("key")
            .append_column("key", key_indices)
            .drop_null()
            .sort_by("id")
        )
        if not len(queries):
            return
        left = Postings(
            *factorise_ids(queries["id"]),
            np.asarray(queries["key"]),
            np.asarray(queries["weight"]),
        )
        depths = None
        if selection.beyond_depth_above is not None:
            depths = np.asarray(queries["depth"])[
                np.searchsorted(left.vectors, np.arange(len(left.ids)))
            ]
        yield from self._lists(left, excluded, depths)

    def _lists(
        self, left: Postings, excluded: pa.Table | None, depths: np.ndarray | None
    ) -> Iterator[pa.RecordBatch]:
        """Score every pair of vectors that share a key.

        When many cells are non-zero, terms are accumulated in a dense array, and hot keys, such as a heavy user or a
        common tag, use dense matrix multiplication instead of pairing individual postings.
        """
        selection, width = self.selection, len(self.ids)
        selector = Selector(selection, left.ids, self.ids, excluded, depths)
        fanout = self.holders[left.keys]

        if fanout.sum() * _CELLS_PER_PAIR < len(left.ids) * width:
            for rows, chunks in self._paired_slices(left, fanout, work_per_row=0):
                cells, scores, shared = _sum_by_cell(chunks, selection.count_shared)
                yield selector.from_cells(cells + rows.start * width, scores, shared)
            return

        hot_keys = self._common_keys(left, fanout)
        is_hot = np.isin(left.keys, hot_keys)
        cells = hot_keys.searchsorted(left.keys[is_hot]), left.vectors[is_hot]
        left_weights, left_indicator = self._dense_part(
            (len(hot_keys), len(left.ids)), cells, left.weights[is_hot]
        )
        postings = concat_ranges(self.first_holder[hot_keys], self.holders[hot_keys])
        cells = (
            np.repeat(np.arange(len(hot_keys)), self.holders[hot_keys]),
            self.vectors[postings],
        )
        right_weights, right_indicator = self._dense_part(
            (len(hot_keys), width), cells, self.weights[postings]
        )
        fanout[is_hot] = 0
        work_per_row = min(width, max(width, _WORK_PER_SLICE) // _MIN_DENSE_ROWS)
        for rows, chunks in self._paired_slices(left, fanout, work_per_row):
            scores = left_weights[:, rows].T @ right_weights
            shared = (
                left_indicator[:, rows].T @ right_indicator
                if selection.count_shared
                else None
            )
            for cells, terms in chunks:
                np.add.at(scores.ravel(), cells, terms)
                if selection.count_shared:
                    np.add.at(shared.ravel(), cells, np.float32(1))
            yield selector.from_rows(rows.start, scores, shared)

    def _common_keys(self, left: Postings, fanout: np.ndarray) -> np.ndarray:
        """Return the sorted hot keys, for which a dense product is cheaper. ``fanout`` is given per query posting."""
        height, width = len(left.ids), len(self.ids)
        keys, query_counts = np.unique(
            left.keys[fanout > width // _MULTIPLICATIONS_PER_PAIR], return_counts=True
        )
        pair_counts = query_counts * self.holders[keys]
        top_indices = np.argsort(-pair_counts)[: _MAX_DENSE_CELLS // max(height, width)]
        return np.sort(
            keys[
                top_indices[
                    pair_counts[top_indices]
                    > height * width / _MULTIPLICATIONS_PER_PAIR
                ]
            ]
        )

    def _paired_slices(
        self, left: Postings, fanout: np.ndarray, work_per_row: int
    ) -> Iterator[tuple[slice, _TermChunks]]:
        """Yield row slices, with the slice-relative cell and weight product of each pair of postings that share a key.

        ``fanout`` is the number of shard postings that each query posting is paired with. A single bestseller's row
        can match nearly all of them, so a slice's cells and terms are generated in chunks.
        """

        def iter_term_chunks(postings: slice, first_row: int) -> _TermChunks:
            columns = [
                values[postings]
                for values in (left.vectors, left.keys, left.weights, fanout)
            ]
            total_pairs = fanout[postings].sum()
            boundaries = np.linspace(
                0,
                total_pairs,
                total_pairs // _WORK_PER_SLICE,
                endpoint=False,
                dtype=np.int64,
            )[1:]
            splits = fanout[postings].cumsum().searchsorted(boundaries)
            for vectors, keys, weights, counts in zip(
                *(np.split(values, splits) for values in columns), strict=True
            ):
                match_indices = concat_ranges(self.first_holder[keys], counts)
                cells = np.repeat(
                    (vectors.astype(np.int64) - first_row) * len(self.ids), counts
                )
                cells += self.vectors.take(match_indices)
                terms = np.repeat(weights, counts)
                terms *= self.weights.take(match_indices)
                yield cells, terms

        row_offsets = np.searchsorted(left.vectors, np.arange(len(left.ids) + 1))
        for rows in slice_by_cost(
            np.bincount(left.vectors, fanout) + work_per_row, _WORK_PER_SLICE
        ):
            yield rows, iter_term_chunks(
                slice(row_offsets[rows.start], row_offsets[rows.stop]), rows.start
            )

    def _dense_part(
        self,
        shape: tuple[int, int],
        cells: tuple[np.ndarray, np.ndarray],
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Build a dense (hot keys x vectors) weight matrix and, if shared keys are counted, a 0/1 indicator matrix."""
        matrix, indicator = np.zeros(shape), None
        matrix[cells] = weights
        if self.selection.count_shared:
            indicator = np.zeros(shape, np.float32)
            indicator[cells] = 1
        return matrix, indicator


def _compress_postings(postings: pa.RecordBatch) -> bytes:
    if postings["key"].type == pa.int64() and not postings["key"].null_count:
        # Overflow is safe: a delta wraps around, and so does the cumulative sum that decodes it.
        deltas = pa.array(np.diff(postings["key"], prepend=0))
        postings = postings.set_column(
            postings.column_names.index("key"), "step", deltas
        )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, postings.schema, options=options) as writer:
        writer.write_batch(postings)
    return sink.getvalue().to_pybytes()


def _decompress_postings(payload: bytes) -> pa.RecordBatch:
    postings = pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    if "step" in postings.column_names:
        return postings.set_column(
            postings.column_names.index("step"),
            "key",
            pc.cumulative_sum(postings["step"]),
        )
    return postings


def _split_by_shard(
    routed: pa.RecordBatch, order: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each shard id with the ``mark_homes`` rows routed to it, in the given ``order``."""
    width = len(routed["homes"][0].as_py())
    data = routed["homes"].take(order).buffers()[2]
    bits = np.frombuffer(data, np.uint8, len(order) * width).reshape(-1, width)
    postings = routed.drop_columns("homes")
    for shard in np.flatnonzero(
        np.unpackbits(np.bitwise_or.reduce(bits), bitorder="little")
    ).tolist():
        yield shard, postings.take(order[bits[:, shard // 8] & (1 << shard % 8) > 0])


def _sum_by_cell(
    chunks: _TermChunks, count_shared: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Aggregate terms by cell, returning the sorted distinct cells, their sums and, optionally, their term counts."""
    cells = np.empty(0, np.int64)
    sums = np.empty(0)
    shared = np.empty(0) if count_shared else None
    for chunk_cells, terms in chunks:
        cells, inverse = np.unique(np.append(cells, chunk_cells), return_inverse=True)
        sums = np.bincount(inverse, np.append(sums, terms))
        if count_shared:
            shared = np.bincount(inverse, np.append(shared, np.ones(len(terms))))
    return cells, sums, shared
