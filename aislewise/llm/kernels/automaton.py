"""Detect test set leakage by scanning texts with a generalised suffix automaton built from the words of test items.

A *window* is a word n-gram from a test item that is long enough to count as a leak.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from aislewise.llm.kernels.words import NOT_ALPHANUMERIC, Words

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "first_word", "end_word"], pa.int64())
)
SHARD_LEAKS_SCHEMA = pa.schema(
    {
        "text_key": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
        "longest_match": pa.int64(),
    }
)

_INT32_MAX = np.iinfo(np.int32).max


def normalised_words(texts: pa.Array) -> Words:
    """Tokenise texts into the lowercase alphanumeric words used to compare items and documents."""
    return Words.of(texts, NOT_ALPHANUMERIC, lower=True)


def window_widths(
    word_counts: np.ndarray, length_limit: int, coverage_limit: float
) -> np.ndarray:
    """Return the minimum number of consecutive words that counts as a leak, given each item's word count."""
    return np.clip(
        np.ceil(np.round(coverage_limit * word_counts, 9)), 1, length_limit
    ).astype(np.int64)


class SuffixAutomaton:
    """Recognises every contiguous subsequence of the given token sequences. State 0 is the empty sequence."""

    def __init__(self, sequences: list[list[int]]):
        transitions: list[dict[int, int]] = [{}]
        links, lengths = [-1], [0]

        def add_state(length: int, link: int, outgoing: dict[int, int]) -> int:
            transitions.append(outgoing)
            links.append(link)
            lengths.append(length)
            return len(transitions) - 1

        def get_or_clone_target(state: int, token: int) -> int:
            """Return the state whose longest match is that of ``state`` plus ``token``, cloning it if needed."""
            target = transitions[state][token]
            if lengths[target] == lengths[state] + 1:
                return target
            links[target] = clone = add_state(
                lengths[state] + 1, links[target], dict(transitions[target])
            )
            while state >= 0 and transitions[state].get(token) == target:
                transitions[state][token] = clone
                state = links[state]
            return clone

        for sequence in sequences:
            last = 0
            for token in sequence:
                if token in transitions[last]:
                    last = get_or_clone_target(last, token)
                    continue
                state, last = last, add_state(lengths[last] + 1, 0, {})
                while state >= 0 and token not in transitions[state]:
                    transitions[state][token] = last
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, token)

        edges = np.fromiter(
            chain.from_iterable(sorted(outgoing.items()) for outgoing in transitions),
            np.dtype((np.int32, 2)),
        )
        self.links = np.array(links, np.int32)
        self.lengths = np.array(lengths, np.int32)
        self._bounds = lengths_to_offsets([len(outgoing) for outgoing in transitions])
        self._tokens = edges[:, 0].copy()
        self._targets = edges[:, 1].copy()

    def matches(
        self, stream: list[int], max_length: int = _INT32_MAX
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, capped at ``max_length``."""
        links, lengths, offsets, tokens, targets = map(
            memoryview,
            (self.links, self.lengths, self._bounds, self._tokens, self._targets),
        )
        state = length = 0
        for token in stream:
            while True:
                edge = bisect_left(tokens, token, offsets[state], offsets[state + 1])
                if edge < offsets[state + 1] and tokens[edge] == token:
                    state = targets[edge]
                    length = min(length + 1, max_length)
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            while state and lengths[links[state]] >= length:
                state = links[state]
            yield state, length


@dataclass
class _MatchResult:
    """The matches between one text and the test items."""

    word_spans: list[tuple[int, int]] = field(default_factory=list)
    windows: set[int] = field(default_factory=set)
    longest: int = 0


class ItemMatcher:
    """Matches texts against test items using a suffix automaton whose states are annotated with their windows."""

    def __init__(
        self,
        item_ids: list[str | None],
        texts: pa.Array,
        length_limit: int,
        coverage_limit: float,
    ):
        words = normalised_words(texts)
        sequences = [
            words.ids[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        widths = window_widths(words.counts, length_limit, coverage_limit)
        self._length_limit = length_limit
        self._item_ids = item_ids
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(sequences)
        self._mark_windows(sequences, widths.tolist())

        # The extra last entry is for out-of-vocabulary words, which have ID -1.
        self._narrowest_from = np.full(len(words.vocabulary) + 1, _INT32_MAX)
        window_counts = np.maximum(words.counts - widths + 1, 0)
        first_tokens = words.ids[concat_ranges(words.bounds[:-1], window_counts)]
        np.minimum.at(
            self._narrowest_from, first_tokens, np.repeat(widths, window_counts)
        )
        self._pair_bits = len(words.ids).bit_length() + 4
        self._has_pair = np.zeros(1 << self._pair_bits, bool)
        self._has_pair[self._pair_slots(words.ids)] = True

    def scan(
        self, texts: pa.Array, known_spans: pa.Array | None = None
    ) -> dict[str, object]:
        """Find the leaks in each text and merge them with ``known_spans``, the leaks found for other items."""
        words = normalised_words(texts)
        results = self._find(words)
        if known_spans is not None:
            for row in np.flatnonzero(known_spans.is_valid()).tolist():
                results[row].word_spans += [
                    (span["first_word"], span["end_word"])
                    for span in known_spans[row].as_py()
                ]
        columns = {
            "n_hit": 0,
            "longest_match": 0,
            "item_ids": [],
            "spans": [],
            "clean_text": None,
        }
        columns = {name: [value] * len(texts) for name, value in columns.items()}
        for row, result in results.items():
            spans, columns["clean_text"][row] = _remove_spans(
                words, row, _merged(result.word_spans)
            )
            columns["spans"][row] = spans
            columns["n_hit"][row] = sum(
                span["end_word"] - span["first_word"] for span in spans
            )
            columns["longest_match"][row] = result.longest
            columns["item_ids"][row] = self._items_of(result.windows)
        return {"n_words": words.counts, **columns}

    def _mark_windows(self, sequences: list[list[int]], widths: list[int]) -> None:
        automaton = self._automaton
        window_matches = (
            (state, width, item)
            for item, (sequence, width) in enumerate(zip(sequences, widths))
            for state, length in automaton.matches(sequence, width)
            if length == width
        )
        matches = np.unique(
            np.fromiter(window_matches, np.dtype((np.int32, 3))), axis=0
        )
        windows, item_counts = np.unique(matches[:, :2], axis=0, return_counts=True)
        self._widths, self._items, self._item_bounds = (
            windows[:, 1].copy(),
            matches[:, 2].copy(),
            lengths_to_offsets(item_counts),
        )
        self._window_bounds = np.searchsorted(
            windows[:, 0], np.arange(len(automaton.links) + 1)
        )
        # Map each state to the nearest state with windows along its suffix links (itself included), or 0 if none.
        nearest = np.where(
            np.diff(self._window_bounds),
            np.arange(len(automaton.links)),
            automaton.links.clip(0),
        )
        while not np.array_equal(nearest, next_nearest := nearest[nearest]):
            nearest = next_nearest
        self._nearest_marked = nearest

    def _find(self, words: Words) -> dict[int, _MatchResult]:
        links, nearest, window_offsets, widths = map(
            memoryview,
            (
                self._automaton.links,
                self._nearest_marked,
                self._window_bounds,
                self._widths,
            ),
        )
        tokens = np.asarray(
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1), np.int64
        )[words.ids]
        results: dict[int, _MatchResult] = defaultdict(_MatchResult)
        for row, first_word, stream in self._streams(tokens, words.bounds):
            for end, (state, length) in enumerate(
                self._automaton.matches(stream), first_word + 1
            ):
                while state := nearest[state]:
                    for window in range(
                        window_offsets[state], window_offsets[state + 1]
                    ):
                        if widths[window] <= length:
                            result = results[row]
                            result.word_spans.append((end - widths[window], end))
                            result.windows.add(window)
                            # Below the length limit, the longest match may belong to an item that isn't leaked.
                            leak_length = (
                                length
                                if length >= self._length_limit
                                else widths[window]
                            )
                            result.longest = max(result.longest, leak_length)
                    state = links[state]
        return results

    def _streams(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield ``(row, first word index within the text, tokens)`` for each segment long enough to contain a window.

        A match can't span a bigram that appears in no item, so splitting at those bigrams loses no matches.
        """
        is_continuation = np.zeros(len(tokens) + 1, bool)
        is_continuation[1:-1] = self._has_pair[self._pair_slots(tokens)] & (
            np.minimum(tokens[1:], tokens[:-1]) >= 0
        )
        is_continuation[offsets] = False
        splits = np.flatnonzero(~is_continuation)
        remaining = np.repeat(splits[1:], np.diff(splits)) - np.arange(len(tokens))
        segments = np.unique(
            np.searchsorted(
                splits,
                np.flatnonzero(remaining >= self._narrowest_from[tokens]),
                "right",
            )
            - 1
        )
        rows = np.searchsorted(offsets, splits[segments], "right") - 1
        for row, start, end in zip(
            rows.tolist(), splits[segments].tolist(), splits[segments + 1].tolist()
        ):
            yield row, start - int(offsets[row]), tokens[start:end].tolist()

    def _pair_slots(self, tokens: np.ndarray) -> np.ndarray:
        bigrams = (tokens[:-1] << 32) + tokens[1:]
        return (
            bigrams.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._pair_bits)
        ).view(np.int64)

    def _items_of(self, windows: set[int]) -> list[str]:
        window_ids = np.fromiter(windows, np.int64)
        starts = self._item_bounds[window_ids]
        ends = self._item_bounds[window_ids + 1]
        return sorted(
            {
                self._item_ids[item]
                for item in np.unique(self._items[concat_ranges(starts, ends - starts)])
            }
            - {None}
        )


def find_shard_leaks(
    items: pa.Table, candidates: pa.Table, length_limit: int, coverage_limit: float
) -> pa.Table:
    """Scan candidates (``text_key``, ``text``) against one shard of items. The result has ``SHARD_LEAKS_SCHEMA``."""
    matcher = ItemMatcher(
        items["item_id"].to_pylist(),
        items["text"].combine_chunks(),
        length_limit,
        coverage_limit,
    )
    results = (
        {"text_key": batch["text_key"], **matcher.scan(batch["text"])}
        for batch in slice_batches(candidates.to_batches())
    )
    return pa.Table.from_batches(
        [
            pa.RecordBatch.from_pydict(columns, SHARD_LEAKS_SCHEMA)
            for columns in results
        ],
        SHARD_LEAKS_SCHEMA,
    )


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Sort the spans and merge overlapping or adjacent ones."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(
    words: Words, row: int, word_spans: list[list[int]]
) -> tuple[list[dict[str, int]], str]:
    """Return the spans with their code point offsets, and the text with those spans removed."""
    spans = []
    clean_parts = []
    word_offset = words.bounds[row]
    byte_offset, end = words.text_bounds[row], 0
    for first_word, end_word in word_spans:
        first_byte = words.starts[word_offset + first_word]
        end_byte = words.ends[word_offset + end_word - 1]
        clean_parts.append(words.data[byte_offset:first_byte].decode(errors="replace"))
        start = end + len(clean_parts[-1])
        byte_offset = end_byte
        end = start + len(words.data[first_byte:end_byte].decode(errors="replace"))
        spans.append(
            {"start": start, "end": end, "first_word": first_word, "end_word": end_word}
        )
    return spans, "".join(clean_parts) + words.data[
        byte_offset : words.text_bounds[row + 1]
    ].decode(errors="replace")
