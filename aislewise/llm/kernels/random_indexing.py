"""Random indexing (Kanerva et al., 2000): a word's vector is the sum of its neighbours' sparse random vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from aislewise.llm.kernels.arrays import mix64, owners, slice_batches
from aislewise.llm.kernels.words import Words

# An index vector has one +1 and one -1, at positions determined by the word's hash.
_SIGNS = (1, -1)
_WORDS_PER_STEP = 4096


def accumulate_context_vectors(
    batches: Iterable[pa.RecordBatch],
    row_bits: int,
    dimensions: int,
    window_radius: int,
) -> Iterator[pa.RecordBatch]:
    """Hash each word in a partition to a ``row``, and sum the index vectors of words within ``window_radius`` of it."""
    table = np.zeros((1 << row_bits, dimensions), np.int64)
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        hashes = words.hashes()
        text_ids = owners(words.bounds)
        row_offsets, draws = _rows(hashes, row_bits) * dimensions, mix64(hashes)
        positions = [
            ((draws >> 32 * k & 0xFFFFFFFF) * dimensions >> 32).view(np.int64)
            for k in range(len(_SIGNS))
        ]
        for distance in range(1, window_radius + 1):
            left = np.flatnonzero(text_ids[distance:] == text_ids[:-distance])
            for word, neighbour in ((left, left + distance), (left + distance, left)):
                for sign, position in zip(_SIGNS, positions):
                    np.add.at(
                        table.ravel(), row_offsets[word] + position[neighbour], sign
                    )
    used_rows = np.flatnonzero(table.any(axis=1))
    offsets = dimensions * np.arange(len(used_rows) + 1, dtype=np.int32)
    yield pa.record_batch(
        {
            "row": used_rows,
            "vector": pa.ListArray.from_arrays(offsets, table[used_rows].ravel()),
        }
    )


def normalise_word_vectors(context_sums: np.ndarray) -> np.ndarray:
    """Project out the mean direction, which only reflects overall word frequency, and L2-normalise the vectors."""
    mean_direction = _l2_normalise(context_sums.sum(axis=0))
    return _l2_normalise(
        context_sums - np.outer(context_sums @ mean_direction, mean_direction)
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into their mean and standard deviation, or zeros if it has no words.

    Five diversity features are appended: the norm of the mean, the mean cosine similarity of adjacent vectors, the
    relative frequency of the most common vector, the fraction of distinct vectors, and the log word count.
    """
    words = Words.of(texts)
    rows = _rows(words.hashes(), len(vectors).bit_length() - 1)
    moments = np.zeros((2, len(texts), vectors.shape[1]))
    text_row_keys, frequencies = np.unique_counts(
        owners(words.bounds) * len(vectors) + rows
    )
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_row_keys // len(vectors), frequencies)
    distinct_counts = np.bincount(text_row_keys // len(vectors), minlength=len(texts))
    cosine_sums = np.zeros(len(texts))
    for text_id, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        for chunk_start in range(start, end, _WORDS_PER_STEP):
            chunk_with_next = vectors.take(
                rows[chunk_start : min(chunk_start + _WORDS_PER_STEP + 1, end)], axis=0
            )
            chunk = chunk_with_next[:_WORDS_PER_STEP]
            cosine_sums[text_id] += np.einsum(
                "wd,wd->", chunk_with_next[1:], chunk_with_next[:-1]
            )
            moments[0, text_id] += np.einsum("wd->d", chunk)
            moments[1, text_id] += np.einsum("wd,wd->d", chunk, chunk)
    counts = np.maximum(words.counts, 1)
    means, mean_squares = moments / counts[:, None]
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    ratios = np.stack([cosine_sums, max_frequencies, distinct_counts]) / counts
    return np.column_stack(
        [means, stddevs, np.linalg.norm(means, axis=1), *ratios, np.log(counts)]
    )


def pooled_width(vectors: np.ndarray) -> int:
    return 2 * vectors.shape[1] + 5


def _rows(hashes: np.ndarray, row_bits: int) -> np.ndarray:
    return (hashes >> (64 - row_bits)).view(np.int64)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
