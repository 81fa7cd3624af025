"""Tokenisation and chunking of texts. Encoded text segments are cached to avoid tokenising them again."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from aislewise.llm.kernels.arrays import (
    lengths_to_offsets,
    split_bytes,
    concat_bytes,
    concat_ranges,
    slice_batches,
)
from aislewise.llm.kernels.words import is_one_of

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 120
_SEGMENTS_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters, which are two or three bytes long.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Caching encoder that returns exactly the same IDs as a ``tokenizers`` model, without adding special tokens.

    Byte-level BPE never merges across the start of whitespace, or from a letter into punctuation. Texts are split at
    those boundaries, and only uncached segments go to the model. Any other kind of model receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._can_cut = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(token.content.isascii() for token in added_tokens)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._added = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the per-text offsets. Null texts are treated as empty."""
        data, text_offsets = concat_bytes(texts)
        if not self._can_cut:
            return self._by_model(split_bytes(data, text_offsets))
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = split_bytes(data, boundaries).dictionary_encode()
        ids, offsets = concat_bytes(
            self._recalled(segments.dictionary).take(segments.indices)
        )
        return (
            np.frombuffer(ids, ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _recalled(self, segments: pa.Array) -> pa.Array:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        keys = segments.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._remembered.get, keys)), pa.large_binary())
        is_cache_miss = cached.is_null()
        encoded = self._each(segments.filter(is_cache_miss))
        self._remembered.update(
            zip(keys[np.asarray(is_cache_miss)], encoded.to_numpy(zero_copy_only=False))
        )
        self._remembered_bytes += 2 * encoded.nbytes + _BYTES_PER_CACHE_ENTRY * len(
            encoded
        )
        return pc.replace_with_mask(cached, is_cache_miss, encoded)

    def _each(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token IDs as bytes. Calls are expensive, so segments that can't merge are batched."""
        data, offsets = concat_bytes(segments)
        is_batch_start = ~self._safe_cuts(data)[offsets]
        is_batch_start[::_SEGMENTS_PER_CALL] = True
        ids, _ = self._by_model(split_bytes(data, offsets[is_batch_start]))
        return split_bytes(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )

    def _by_model(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode() for text in texts.to_pylist()]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _safe_cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of the byte offsets where the text can be split without changing its tokenisation."""
        follows_non_space = np.zeros(len(data) + 4, bool)
        follows_non_space[1:-3] = np.frombuffer(data, np.uint8) > ord(" ")
        lead_offsets = np.flatnonzero(is_one_of(data, _UNICODE_SPACE_LEAD_BYTES))
        follows_non_space[lead_offsets + 2] = follows_non_space[lead_offsets + 3] = (
            False
        )
        is_boundary = np.append(follows_non_space[:-4] & is_one_of(data, b" \n"), False)
        is_boundary[1:-1] |= (
            is_one_of(data, ascii_letters.encode())[:-1]
            & is_one_of(data, punctuation.encode())[1:]
        )
        for match in chain.from_iterable(
            pattern.finditer(data) for pattern in self._added
        ):
            is_boundary[match.start() + 1 : match.end()] = False
        return is_boundary


def tokenise_and_chunk(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, chunk_size: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise each document, append ``eos_id`` and split into chunks of ``chunk_size``. The last may be shorter."""
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or Encoder(tokenizer_json)
        ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // chunk_size)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = chunk_size * concat_ranges(0, chunk_counts)
        lengths = np.minimum(doc_lengths[doc_indices] - starts, chunk_size)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": split_bytes(
                    ids_with_eos, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )
