"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
_KEY_BATCH_SIZE = 1 << 16


class KeyIndex:
    """Maps unique keys to their indices. Integer keys use a sorted array, which is far smaller than a hash table."""

    def __init__(self, keys: pa.Array):
        self._keys, self._places = keys, None
        if pa.types.is_integer(keys.type) and len(keys) and not keys.null_count:
            self._places = np.argsort(np.asarray(keys)).astype(np.int32)
            self._keys = keys.take(self._places)

    def places_of(self, keys: ArrowColumn) -> ArrowColumn:
        """Return each key's index, or null if not found. The hash table fallback holds only the requested keys."""
        if self._places is None:
            matched_indices = pc.indices_nonzero(
                pc.is_in(self._keys, pc.unique(keys))
            ).cast(pa.int32())
            return pc.take(
                matched_indices, pc.index_in(keys, self._keys.take(matched_indices))
            )
        batches = (
            keys[start : start + _KEY_BATCH_SIZE]
            for start in range(0, len(keys), _KEY_BATCH_SIZE)
        )
        return pa.chunked_array(list(map(self._searched, batches)), pa.int32())

    def _searched(self, keys: ArrowColumn) -> pa.Array:
        sorted_keys = np.asarray(self._keys)
        lookup_keys = np.asarray(keys.fill_null(0))
        # Binary search is several times faster when the lookup keys are in ascending order.
        order = np.argsort(lookup_keys)
        indices = np.empty(len(lookup_keys), np.int64)
        indices[order] = sorted_keys[:-1].searchsorted(lookup_keys[order])
        return pa.array(
            self._places[indices],
            mask=(sorted_keys[indices] != lookup_keys) | np.asarray(keys.is_null()),
        )


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return flatten_lists(vectors).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_single_list(values: pa.Array) -> pa.ListArray:
    """Wrap all values in a single-row list column."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` defined by ``starts`` and ``counts``."""
    indices = np.repeat(starts - counts.cumsum() + counts, counts)
    indices += np.arange(len(indices))
    return indices


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices that each cost at most ``budget``, excluding the slice's first item."""
    starts = np.flatnonzero(np.diff(np.cumsum(costs) // budget, prepend=-1))
    return starmap(slice, pairwise([*starts, len(costs)]))


def factorise_ids(ids: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids in ascending order and each row's index into them."""
    unique_ids = pc.unique(ids).sort()
    return np.asarray(unique_ids), np.asarray(pc.index_in(ids, unique_ids))
