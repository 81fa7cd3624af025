"""Window hashes of the test items, and a Bloom filter that rules out texts containing none of those windows.

The filter is an array of 64-bit blocks (``cells``). A window's hash selects one block and a bit mask (``marks``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aislewise.llm.kernels.arrays import slice_batches
from aislewise.llm.kernels.automaton import normalised_words, window_widths
from aislewise.llm.kernels.words import Words

_BLOOM_SHIFTS = (40, 46, 52, 58)


def explode_item_windows(
    batches: Iterable[pa.RecordBatch], length_limit: int, coverage_limit: float
) -> Iterator[pa.RecordBatch]:
    """Explode each item's ``text`` into one row per ``window`` hash, with its bit mask (``marks``) and ``width``."""
    for batch in slice_batches(batches):
        words = normalised_words(batch["text"])
        widths = window_widths(words.counts, length_limit, coverage_limit)
        for width in np.unique(widths).tolist():
            text_ids, hashes = _hash_windows(words, width, widths == width)
            rows = _rows(batch, text_ids, hashes).append_column(
                "marks", pa.array(_bloom_masks(hashes).view(np.int64))
            )
            yield rows.append_column("width", pa.array(np.full(len(rows), width)))


@dataclass(frozen=True)
class WindowBloomFilter:
    """Bloom filter of item windows. False positives increase as it fills, but there are no false negatives."""

    widths: list[int]
    cells: np.ndarray

    def passing(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode ``text`` into one row per ``window`` hash that may also occur in a test item."""
        for batch in slice_batches(batches):
            words = normalised_words(batch["text"])
            for width in self.widths:
                text_ids, hashes = _hash_windows(words, width)
                is_candidate = (
                    _bloom_masks(hashes) & ~self.cells[hashes % len(self.cells)] == 0
                )
                yield _rows(batch, text_ids[is_candidate], hashes[is_candidate])


def _hash_windows(
    words: Words, width: int, text_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every window of ``width`` words in the texts selected by ``text_mask``."""
    counts = np.maximum(words.counts - width + 1, 0) * text_mask
    return np.repeat(np.arange(len(counts)), counts), words.window_hashes(width, counts)


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in _BLOOM_SHIFTS]
    )


def _rows(
    batch: pa.RecordBatch, text_ids: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    return (
        batch.drop_columns("text")
        .take(text_ids)
        .append_column("window", pa.array(hashes.view(np.int64)))
    )
