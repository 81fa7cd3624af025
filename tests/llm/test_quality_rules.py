"""Check text quality statistics against a reference implementation that counts without hashing."""

import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.kernels.quality import compute_text_stats
from aislewise.llm.quality_rules import (
    fit_log_ratios,
    with_quality_stats,
    filter_by_quality,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(["a ", "a a a ", "\n", "é#", "\x0b", "\u00a0"])).map(
        "".join
    )
)


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def grams(text):
    words = text.split()
    bigrams = (
        () if word == next_word else (word, next_word)
        for word, next_word in zip(words, [*words[1:], None])
    )
    return [*words, *bigrams, *((word[-2:],) for word in words)]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_text_stats_match_reference_counts(texts):
    actual = compute_text_stats(pa.array(texts, pa.string()), np.zeros(16))
    assert list(zip(*(actual[name] for name in STATISTICS))) == [
        counted(text or "") for text in texts
    ]
