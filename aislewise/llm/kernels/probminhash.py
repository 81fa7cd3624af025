"""ProbMinHash signatures (Ertl, 2020) of weighted shingles, and the probability Jaccard similarity they estimate."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aislewise.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    SLICE_ROWS,
    split_bytes,
    concat_bytes,
    mix64,
    owners,
    slice_batches,
    iter_text_slices,
)
from aislewise.llm.kernels.words import Words

CHECK_TYPE = np.dtype("<u2")

_TEXT_BITS = SLICE_ROWS.bit_length()
_HASH_BITS = 64 - _TEXT_BITS
# An arrival is packed as its float64 time, which sorts like an integer, with a shingle ID in the three low bytes.
_ID_MASK = np.uint64(0xFFFFFF)
_TIME_MASK = ~_ID_MASK
_ARRIVALS_PER_STEP = 50_000
_CELLS_PER_PRODUCT = 1 << 21
_ROUNDING_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """The distinct shingle hashes of one text, in ascending order, and their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray


def compute_signatures(
    texts: pa.Array, shingle_size: int, n_bands: int, band_size: int
) -> dict[str, pa.Array]:
    """Compute each text's ``signature``, one byte per slot. The fraction of matching slots estimates similarity.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Arrivals are assigned to
    random slots, and each slot keeps its earliest. A shingle is dropped once its time exceeds every slot's minimum.

    ``checks`` adds a two-byte checksum per band. Without it, bands that differ in one slot would collide 1 time in 256.
    """
    (seeds, weights, offsets), n_slots = (
        _weighted_shingles(texts, shingle_size),
        n_bands * band_size,
    )
    text_ids = owners(offsets)
    scales = 1 / weights
    elapsed = np.zeros(len(seeds))
    minima = np.full((len(texts), n_slots), ~np.uint64(0))
    n_drawn = 0
    while len(seeds):
        n_steps = min(max(_ARRIVALS_PER_STEP // len(seeds), 1), n_slots)
        draws = mix64(
            seeds
            + GOLDEN_RATIO_64
            * np.arange(n_drawn, n_drawn + n_steps, dtype=np.uint64)[:, None]
        )
        times = -np.log(((draws >> 32) + 0.5) / (1 << 32)) * scales
        times[0] += elapsed
        for step in range(1, n_steps):
            times[step] += times[step - 1]
        slots = text_ids * n_slots + ((draws >> 8 & 0xFFFFFF) * n_slots >> 24).view(
            np.int64
        )
        arrivals = times.view(np.uint64) & _TIME_MASK | draws & _ID_MASK
        np.minimum.at(minima.ravel(), slots.ravel(), arrivals.ravel())
        active = np.flatnonzero(
            times[-1].view(np.uint64) & _TIME_MASK <= minima.max(axis=1)[text_ids]
        )
        seeds = seeds[active]
        text_ids = text_ids[active]
        scales = scales[active]
        elapsed = times[-1, active]
        n_drawn = n_drawn + n_steps
    checksums = (
        (minima >> 8)
        .reshape(len(texts), n_bands, band_size)
        .sum(axis=2)
        .astype(CHECK_TYPE)
    )
    row_offsets = np.arange(len(texts) + 1)
    return {
        "signature": split_bytes(
            minima.astype(np.uint8).ravel(), n_slots * row_offsets
        ),
        "checks": split_bytes(
            checksums.ravel(), n_bands * CHECK_TYPE.itemsize * row_offsets
        ),
    }


def iter_shingles(texts: pa.Array, shingle_size: int) -> Iterator[Shingles]:
    for text_slice in iter_text_slices(texts):
        hashes, weights, offsets = _weighted_shingles(texts[text_slice], shingle_size)
        yield from (
            Shingles(hashes[start:end], weights[start:end])
            for start, end in pairwise(offsets)
        )


def explode_shingle_weights(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    """Explode ``text`` into one row per distinct ``shingle``, with its normalised weight as ``share``."""
    for batch in slice_batches(batches):
        hashes, weights, offsets = _weighted_shingles(batch["text"], shingle_size)
        text_ids = owners(offsets)
        exploded = (
            batch.drop_columns("text")
            .take(text_ids)
            .append_column("shingle", pa.array(hashes.view(np.int64)))
        )
        yield exploded.append_column(
            "share", pa.array(weights / np.bincount(text_ids, weights)[text_ids])
        )


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the shared shingles i.

    In descending order of ``x / y``, the first term is larger up to i and the second after it, so prefix sums suffice.
    """
    positions = np.searchsorted(right.hashes, left.hashes).clip(
        max=len(right.hashes) - 1
    )
    is_shared = right.hashes[positions] == left.hashes
    x = left.weights[is_shared]
    y = right.weights[positions[is_shared]]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    x_prefix = left.weights.sum() - x.sum() + x.cumsum()
    y_suffix = right.weights.sum() - y.cumsum()
    return float(np.sum(1 / (x_prefix / x + y_suffix / y)))


def find_spanning_edges(
    members: pa.StructArray, shingle_size: int, threshold: float
) -> list[tuple[int, int]]:
    """Merge the components (``root``) that contain similar texts, and return one edge per merge."""
    roots = members.field("root").to_numpy().copy()
    shingles = list(iter_shingles(members.field("text"), shingle_size))
    # The tolerance allows for float32 rounding in the upper bounds.
    is_candidate = np.triu(_similarity_upper_bounds(shingles) >= threshold - 1e-3, 1)
    for left in np.flatnonzero(is_candidate.any(axis=1)):
        for right in np.flatnonzero(is_candidate[left] & (roots != roots[left])):
            low, high = sorted((roots[left], roots[right]))
            if (
                low != high
                and probability_jaccard(shingles[left], shingles[right])
                >= threshold - _ROUNDING_TOLERANCE
            ):
                roots[roots == high] = low
    return list(
        {
            (old, new)
            for old, new in zip(members.field("root").to_pylist(), roots.tolist())
            if old != new
        }
    )


def find_candidate_members(
    tile: dict[str, int], members: pa.StructArray, band_size: int, min_agreement: float
) -> np.ndarray:
    """Return the members (``node``) whose signature is similar to that of a member of another component.

    Each pair is considered only in its first matching band, excluding ``deferred_bands``, and in one tile of that band.
    """
    signatures = np.frombuffer(
        concat_bytes(members.field("signature"))[0], np.uint8
    ).reshape(len(members), -1)
    checksums = np.frombuffer(
        concat_bytes(members.field("checks"))[0], CHECK_TYPE
    ).reshape(len(members), -1)
    nodes, roots, blocks = (
        members.field(name).to_numpy() for name in ("node", "root", "block")
    )
    is_candidate = np.zeros(len(members), bool)
    deferred_bands = members.field("deferred_bands")
    in_scope = (blocks == tile["column"]) | (tile["column"] == tile["row"] + 1)
    for member in np.flatnonzero(blocks == tile["row"]):
        others = np.flatnonzero(
            in_scope & (roots != roots[member]) & ~(is_candidate & is_candidate[member])
        )
        slot_matches = signatures[others] == signatures[member]
        similar = np.flatnonzero(
            np.count_nonzero(slot_matches, axis=1)
            >= min_agreement * signatures.shape[1]
        )
        if not len(similar):
            continue
        band_matches = (
            slot_matches[similar].reshape(len(similar), -1, band_size).all(axis=2)
        )
        band_matches &= checksums[others[similar]] == checksums[member]
        band_matches[:, deferred_bands[member].as_py() or []] = False
        neighbours = others[similar[~band_matches[:, : tile["band"]].any(axis=1)]]
        is_candidate[neighbours] = True
        is_candidate[member] |= len(neighbours) > 0
    return nodes[is_candidate]


def _weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and counts, plus per-text offsets. A short text is one shingle."""
    words = Words.of(texts, lower=True)
    counts = np.maximum(words.counts - shingle_size + 1, 1)
    text_keys = np.arange(len(texts) + 1, dtype=np.uint64) << _HASH_BITS
    hashes = words.window_hashes(shingle_size, counts) >> _TEXT_BITS
    keys, weights = np.unique_counts(np.repeat(text_keys[:-1], counts) | hashes)
    return keys & (1 << _HASH_BITS) - 1, weights, np.searchsorted(keys, text_keys)


def _similarity_upper_bounds(texts: list[Shingles]) -> np.ndarray:
    """Return the similarity upper bound ``1 / (1/a + 1/b - 1)`` for every pair of texts.

    Here a and b are the fractions of each text's weight on shared shingles. The bound is exact if no shingle repeats.
    """
    text_ids = np.repeat(
        np.arange(len(texts)), [len(shingles.hashes) for shingles in texts]
    )
    weights = np.concatenate(
        [shingles.weights / shingles.weights.sum() for shingles in texts]
    )
    hashes = np.concatenate([shingles.hashes for shingles in texts])
    order = np.argsort(hashes, kind="stable")
    is_group_start = np.concatenate([[True], np.diff(hashes[order]) != 0, [True]])
    is_shared = ~(is_group_start[:-1] & is_group_start[1:])
    entries = order[is_shared]
    columns = np.cumsum(is_group_start[:-1][is_shared]) - 1

    coverage = np.zeros((len(texts), len(texts)), np.float32)
    chunk_size = _CELLS_PER_PRODUCT // len(texts)
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros(
            (len(texts), min(chunk_size, columns[-1] + 1 - start)), np.float32
        )
        matrix[text_ids[entries[chunk]], columns[chunk] - start] = weights[
            entries[chunk]
        ]
        coverage += matrix @ np.sign(matrix).T
    product = coverage * coverage.T
    return product / np.maximum(coverage + coverage.T - product, _ROUNDING_TOLERANCE)
