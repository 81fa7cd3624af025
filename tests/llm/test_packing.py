"""Check token ids against the reference tokenizer, and best-fit packing against a linear search."""

import os
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewise.llm.kernels.best_fit import best_fit_decreasing
from aislewise.llm.kernels.tokens import Encoder
from aislewise.llm.packing import TOKENIZER_FILE, join_sequences
from aislewise.llm.plans import packed_pieces

DETERMINISTIC_SETTINGS = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)
TEXT_FRAGMENTS = [
    *" \n\t'.,|1aé茶😀\u00a0\u2028\u3000\x85\x1c\x00",
    "  ",
    "s",
    "re",
    "'ll",
    "The",
]
TEXT_FRAGMENTS += ["<|endoftext", "|>", "<|endoftext|>"]
TEXT = (
    st.none()
    | st.text(max_size=9)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)
TEXTS = st.lists(TEXT, max_size=8)


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def models(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_cached_encoding_matches_reference_tokenizer(models, texts):
    encoder, tokenizer = models
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_text(tokenizer, text) for text in texts
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(1, 15), max_size=60), st.integers(15, 17))
def test_assigns_each_piece_to_best_fit_window(lengths, capacity):
    windows, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    used_by_window = defaultdict(int)
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        expected_offset = max(
            (
                used
                for used in used_by_window.values()
                if used + lengths[piece] <= capacity
            ),
            default=0,
        )
        assert offsets[piece] == used_by_window[windows[piece]] == expected_offset
        used_by_window[windows[piece]] += lengths[piece]
