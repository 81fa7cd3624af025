"""Property-based tests comparing the suffix automaton and leak detection with brute-force n-gram matching."""

import re
from math import ceil

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from aislewise.llm.decontamination import find_leaks, remove_leaks
from aislewise.llm.kernels.automaton import ItemMatcher, SuffixAutomaton

ITEMS_SCHEMA = "item_id bigint, text string"
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
TOKENS = st.lists(st.integers(0, 2), max_size=25)
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(["a ", "A, ", "b\n", "é ", "É-", "b"]), max_size=30).map(
        "".join
    )
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def runs(sequence, n):
    return [
        tuple(sequence[start : start + n]) for start in range(len(sequence) - n + 1)
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_automaton_tracks_longest_match(sequences, tokens):
    known_ngrams = {
        ngram
        for sequence in sequences
        for n in range(26)
        for ngram in runs(sequence, n)
    } | {()}
    ends = range(1, len(tokens) + 1)
    expected_lengths = [
        max(n for n in range(end + 1) if tuple(tokens[end - n : end]) in known_ngrams)
        for end in ends
    ]
    assert [
        length for _, length in SuffixAutomaton(sequences).matches(tokens)
    ] == expected_lengths


@DETERMINISTIC_SETTINGS
@given(TEXTS, TEXTS, st.integers(1, 6), st.sampled_from([0.5, 1.0]))
def test_leaks_match_brute_force_ngram_search(
    items, texts, length_limit, coverage_limit
):
    matcher = ItemMatcher(
        list(map(str, range(len(items)))),
        pa.array(items, pa.string()),
        length_limit,
        coverage_limit,
    )
    result = matcher.scan(pa.array(texts, pa.string()))
    for doc_index, words in enumerate(map(words_of, texts)):
        matched_positions, leaked_ids = set(), set()
        for item_id, item_words in enumerate(map(words_of, items)):
            n = max(1, min(length_limit, ceil(coverage_limit * len(item_words))))
            for start, ngram in enumerate(runs(words, n)):
                if ngram in runs(item_words, n):
                    matched_positions.update(range(start, start + n))
                    leaked_ids.add(str(item_id))
        assert (result["n_words"][doc_index], result["n_hit"][doc_index]) == (
            len(words),
            len(matched_positions),
        )
        assert result["item_ids"][doc_index] == sorted(leaked_ids)
        span_words = words_of(
            " ".join(
                texts[doc_index][span["start"] : span["end"]]
                for span in result["spans"][doc_index]
            )
        )
        assert span_words == [words[position] for position in sorted(matched_positions)]
        assert not matched_positions or words_of(result["clean_text"][doc_index]) == [
            w for i, w in enumerate(words) if i not in matched_positions
        ]
