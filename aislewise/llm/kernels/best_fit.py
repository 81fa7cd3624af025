"""Best-fit decreasing bin packing (as in Ding et al., 2024), using a segment tree over remaining window capacity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_ROWS = 1024


class OpenWindows:
    """Context windows indexed by remaining capacity. Each operation takes O(log capacity) time."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        # Max segment tree: leaf i stores i if some window has exactly i tokens of capacity left, otherwise 0.
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window_id: int, remaining: int) -> None:
        self._by_room[remaining].append(window_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its ID and remaining capacity, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._first_leaf
        window_id = self._by_room[remaining].pop()
        self._refresh(remaining)
        return window_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._tree[node] = remaining if self._by_room[remaining] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based window ID and offset in that window. Equal lengths are placed in input order."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = OpenWindows(capacity)
    window_count = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(order.tolist(), lengths[order].tolist()):
        window_id, remaining = open_windows.take_tightest(length) or (
            window_count,
            capacity,
        )
        window_count += window_id == window_count
        window_ids[chunk_index], offsets[chunk_index] = window_id, capacity - remaining
        if remaining > length:
            open_windows.add(window_id, remaining - length)
    return window_ids, offsets


def pack_shard(
    chunks: pa.RecordBatch, capacity: int, shard_id: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack one shard's chunks and yield them sorted by the new ``sequence_id`` (unique across shards) and ``offset``."""
    tiebreak_order = np.asarray(
        pc.sort_indices(chunks, [("doc_id", "ascending"), ("start", "ascending")])
    )
    window_ids, offsets = best_fit_decreasing(
        np.asarray(chunks["length"])[tiebreak_order], capacity
    )
    for rows in np.split(
        np.lexsort([offsets, window_ids]), range(_BATCH_ROWS, len(chunks), _BATCH_ROWS)
    ):
        batch = chunks.take(tiebreak_order[rows]).append_column(
            "sequence_id", pa.array(window_ids[rows] * shards + shard_id)
        )
        yield batch.append_column("offset", pa.array(offsets[rows]))
