"""Vectorised splitting of a text column into words, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aislewise.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    split_bytes,
    concat_bytes,
    mix64,
    concat_ranges,
    segment_sums,
)

# Word separators: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Columnar representation of the words in a batch of texts, in their original order."""

    data: bytes
    """The concatenated UTF-8 bytes of the texts, with case preserved."""
    text_bounds: np.ndarray
    """Per-text byte offsets into ``data``."""
    starts: np.ndarray
    """Each word's start offset in ``data``."""
    ends: np.ndarray
    """Each word's end offset in ``data`` (exclusive)."""
    ids: np.ndarray
    """Each word's index in ``vocabulary``."""
    vocabulary: pa.Array
    """The distinct words."""
    bounds: np.ndarray
    """Per-text offsets into the word arrays."""

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> Words:
        """Split texts into words on ``separators``. ``lower`` lowercases A-Z only. Null texts have no words."""
        data, text_offsets = concat_bytes(texts)
        is_separator = is_one_of(data, separators)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] != is_separator[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
        word_bytes = data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        encoded = split_bytes(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        ids = np.asarray(encoded.indices, np.intp)
        return cls(
            data,
            text_offsets,
            starts,
            ends,
            ids,
            encoded.dictionary,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        word_bytes, offsets = concat_bytes(self.vocabulary)
        positional_bytes = concat_ranges(0, np.diff(offsets)) << 8 | np.frombuffer(
            word_bytes, np.uint8
        )
        return mix64(segment_sums(mix64(positional_bytes.view(np.uint64)), offsets))[
            self.ids
        ]

    def window_hashes(self, width: int, window_counts: np.ndarray) -> np.ndarray:
        """Hash the first ``window_counts`` windows of ``width`` words in each text, zero-padding past its end."""
        padded = np.zeros(len(self.ids) + (len(window_counts) + 1) * width, np.uint64)
        text_starts = self.bounds[:-1] + width * np.arange(len(window_counts))
        padded[concat_ranges(text_starts, self.counts)] = self.hashes()
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[shift : shift - width]
        return mix64(rolling_hashes[concat_ranges(text_starts, window_counts)])


def is_one_of(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_values for code in range(256))), bool
    )
