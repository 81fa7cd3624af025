"""Feature counting and lookup for language model scoring.

Each feature has a 64-bit key: a byte n-gram is its own key, and a token's key is its hash with the sign bit set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from aislewise.llm.kernels.arrays import slice_batches, segment_sums
from aislewise.llm.kernels.context_tree import extract_byte_ngrams
from aislewise.llm.kernels.words import Words

_END_TOKEN = np.iinfo(np.int64).min
_MAX_PENDING_ROWS = 1_500_000


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of each text's lowercased words and end token, along with the per-text offsets."""
    words = Words.of(texts, lower=True)
    keys = np.insert(
        words.hashes().view(np.int64) | _END_TOKEN, words.bounds[1:], _END_TOKEN
    )
    return keys, words.bounds + np.arange(len(words.bounds))


def count_features(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Count each key across all texts in a partition (``seen``) and across its ``is_training`` texts (``trained``).

    Partial counts are flushed to bound memory use, so a key may be emitted more than once.
    """
    pending: list[pa.Table] = []
    for batch in slice_batches(batches):
        for is_training in (True, False):
            texts = batch["text"].filter(
                np.asarray(batch["is_training"]) == is_training
            )
            keys, counts = np.unique_counts(
                np.concatenate(
                    [token_keys(texts)[0], extract_byte_ngrams(texts, depth)[0]]
                )
            )
            pending.append(
                pa.table({"key": keys, "seen": counts, "trained": counts * is_training})
            )
        if sum(map(len, pending)) > _MAX_PENDING_ROWS:
            pending = [_merge_counts(pending)]
            if 3 * len(pending[0]) > 2 * _MAX_PENDING_ROWS:
                yield from pending.pop().to_batches()
    if pending:
        yield from _merge_counts(pending).to_batches()


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    keys, seen, trained = (
        column.to_numpy() for column in pa.concat_tables(partial_counts).columns
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    seen, trained = (
        np.add.reduceat(counts[order], group_starts) for counts in (seen, trained)
    )
    return pa.table({"key": keys[group_starts], "seen": seen, "trained": trained})


class CommonFeatures:
    """Lookup table of the most frequent features, held in memory by every task."""

    def __init__(self, features: pa.Table):
        self._keys = pd.Index(features["key"].to_numpy())
        # Missing keys get index -1, so append a default value for them.
        self._log10_p = np.append(features["log10_p"].to_numpy(), 0.0)
        self._is_known = np.append(features["is_known"].to_numpy(), False)

    def add_up(self, texts: pa.Array, depth: int) -> dict[str, object]:
        """Return each text's totals over the common features, along with the keys of its rare features."""
        tokens, token_offsets = token_keys(texts)
        ngrams, ngram_offsets = extract_byte_ngrams(texts, depth)
        token_indices = self._keys.get_indexer(tokens)
        ngram_indices = self._keys.get_indexer(ngrams)
        return {
            "n_tokens": np.diff(token_offsets),
            "n_bytes": np.diff(ngram_offsets) - 1,
            "n_known": segment_sums(self._is_known[token_indices], token_offsets),
            "base_score": segment_sums(self._log10_p[token_indices], token_offsets),
            "score": segment_sums(self._log10_p[ngram_indices], ngram_offsets),
            "rare_tokens": _to_filtered_lists(tokens, token_indices < 0, token_offsets),
            "rare_grams": _to_filtered_lists(ngrams, ngram_indices < 0, ngram_offsets),
        }


def _to_filtered_lists(
    keys: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    selected = np.flatnonzero(mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(selected, offsets).astype(np.int32), keys[selected]
    )
