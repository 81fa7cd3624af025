"""Hashed n-gram counts and repetition statistics of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    owners,
    concat_ranges,
    slice_batches,
    segment_sums,
)
from aislewise.llm.kernels.words import WHITE_SPACE, Words, is_one_of

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEATED_WORD_HASH = ~np.uint64(0)


def count_ngrams(
    batches: Iterable[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per hash bucket, split by ``is_trusted`` into ``trusted`` and ``others``."""
    counts = np.zeros((1 << bucket_bits, 2), np.int64)
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        is_trusted = np.repeat(np.asarray(batch["is_trusted"]), words.counts)
        np.add.at(
            counts.ravel(),
            (2 * _ngram_buckets(words, bucket_bits) + is_trusted).ravel(),
            1,
        )
    used_buckets = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "others": counts[used_buckets, 0],
            "trusted": counts[used_buckets, 1],
        }
    )


def compute_text_stats(
    texts: pa.Array, log_ratios: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's quality statistics, including the mean of ``log_ratios`` over its n-gram buckets."""
    words = Words.of(texts)
    word_log_ratios = log_ratios[
        _ngram_buckets(words, len(log_ratios).bit_length() - 1)
    ].mean(axis=0)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            ~is_one_of(words.data, WHITE_SPACE + _CONTINUATION_BYTES), words.text_bounds
        ),
        "n_symbols": segment_sums(is_one_of(words.data, SYMBOLS), words.text_bounds),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "log_ratio": segment_sums(word_log_ratios, words.bounds)
        / np.maximum(words.counts, 1),
    }


def _ngram_buckets(words: Words, bucket_bits: int) -> np.ndarray:
    """Return three hash buckets per word: its unigram, its bigram with the next word or end of text, and its suffix.

    Suffixes have low cardinality, and all bigrams of a repeated word share one bucket, so both are well estimated even
    when the words themselves are rare.
    """
    unigrams = words.hashes()
    next_unigrams = np.roll(unigrams, -1)
    next_unigrams[words.bounds[1:][words.counts > 0] - 1] = 0
    data = np.frombuffer(words.data, np.uint8)
    suffixes = (
        data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << 8
        | data[words.ends - 1]
    )
    bigrams = np.where(
        unigrams == next_unigrams,
        _REPEATED_WORD_HASH,
        unigrams * GOLDEN_RATIO_64 + next_unigrams,
    )
    return (
        np.stack([unigrams, mix64(bigrams), mix64(suffixes)]) >> (64 - bucket_bits)
    ).view(np.int64)


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts.cast(pa.binary()).fill_null(b""), b"\n")
    lines = pc.list_flatten(lines_by_text)
    has_word = np.asarray(pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]"))
    text_ids = np.asarray(pc.list_parent_indices(lines_by_text))
    line_keys = np.sort(
        (text_ids << 32 | np.asarray(lines.dictionary_encode().indices))[has_word]
    )
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    window_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    window_keys = words.window_hashes(REPEAT_WINDOW, window_counts) + owners(
        words.bounds
    )[starts].view(np.uint64)
    sorted_keys = np.sort(window_keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = starts[np.asarray(pc.is_in(pa.array(window_keys), duplicate_keys))]
    is_covered = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return segment_sums(is_covered, words.bounds)
