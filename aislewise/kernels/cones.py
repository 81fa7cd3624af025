"""Assign vectors to cones (clusters of similar direction) by their similarity to each centroid."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from aislewise.kernels.arrays import to_matrix, to_vectors

_SLICE_CELLS = 1 << 20

CandidateSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps a matrix of row-by-centroid dot products to the selected row indices and cone indices."""


def route(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray, choose: CandidateSelector
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per cone selected by ``choose``, adding a ``cone`` column."""
    chunk_size = max(1, _SLICE_CELLS // len(centres))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            row_indices, cone_indices = choose(to_matrix(chunk["features"]) @ centres.T)
            yield chunk.take(row_indices).append_column(
                "cone", pa.array(cone_indices, pa.int32())
            )


def nearest(alignments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select the cone with the most similar centroid for each row."""
    return np.arange(len(alignments)), alignments.argmax(axis=1)


def shortlisted(
    thresholds: np.ndarray, alignments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select all (row, cone) pairs whose similarity is at least the cone's threshold."""
    return np.nonzero(alignments >= thresholds)


def direction_sums(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's vectors by nearest centroid, emitting (``cone``, ``total``) for each non-zero sum."""
    totals = np.zeros_like(centres)
    for batch in route(batches, centres, nearest):
        np.add.at(totals, np.asarray(batch["cone"]), to_matrix(batch["features"]))
    nonzero_cones = np.flatnonzero(totals.any(axis=1))
    yield pa.record_batch(
        {
            "cone": pa.array(nonzero_cones, pa.int32()),
            "total": to_vectors(totals[nonzero_cones]),
        }
    )
