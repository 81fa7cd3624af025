"""Merge per-shard results into a single ranked list for each query."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.arrays import flatten_lists
from aislewise.kernels.selection import SCORE_SCALE

# Approximate number of entries merged per slice, sized to fit in the CPU cache.
_SLICE_ENTRIES = 1 << 15


def merge_lists(
    limit: int | None, page_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``limit`` entries per id as pages of (``id``, ``first_pos``, ``recs``).

    Entries are ordered by score descending, then product id ascending. Input rows must be sorted by ``id`` and have
    one array column per entry field.
    """
    for chunk in _slice_at_id_boundaries(batches):
        ids = np.repeat(np.asarray(chunk["id"]), pc.list_value_length(chunk["score"]))
        fields = {
            name: flatten_lists(chunk[name])
            for name in chunk.column_names
            if name != "id"
        }
        order = np.lexsort(
            (
                fields["product_id"],
                -np.rint(fields["score"] * SCORE_SCALE) / SCORE_SCALE,
                ids,
            )
        )
        ranks = np.arange(len(ids)) - ids.searchsorted(ids)
        if limit is not None:
            ids, order, ranks = (
                values[ranks < limit] for values in (ids, order, ranks)
            )
        page_starts = np.flatnonzero(ranks % page_length == 0)
        entries = pa.StructArray.from_arrays(
            [values[order] for values in fields.values()], list(fields)
        )
        recs = pa.ListArray.from_arrays(
            np.append(page_starts, len(order)).astype(np.int32), entries
        )
        yield pa.record_batch(
            {
                "id": ids[page_starts],
                "first_pos": (ranks[page_starts] + 1).astype(np.int32),
                "recs": recs,
            }
        )


def _slice_at_id_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        ids = np.asarray(table["id"])
        lengths = np.asarray(pc.list_value_length(table["score"]))
        slice_starts = np.flatnonzero(
            np.diff(lengths.cumsum() // _SLICE_ENTRIES, prepend=-1)
        )
        boundaries = np.unique(ids.searchsorted(ids[[*slice_starts, -1]]))
        for start, stop in pairwise(boundaries):
            yield table[start:stop]
        pending_batches = table[boundaries[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
