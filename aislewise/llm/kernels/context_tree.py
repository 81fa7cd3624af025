"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from counts.

Each byte is modelled as eight binary decisions. Each bit *prefix* has its own context tree over the preceding bytes,
most recent first. A node mixes its Krichevsky-Trofimov (KT) estimate with the product of its children's probabilities,
using equal priors. This depends only on counts, so it can be computed per subtree after the corpus is counted.

An *n-gram* key packs a byte above its ``depth`` context bytes, of which the most recent is the most significant. A
*node* key packs a prefix, with a leading 1 bit, above its context; dropping the lowest byte gives the parent's key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import lgamma, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.kernels.arrays import concat_bytes

# N-grams that share this many context bytes form a subtree, which is processed by a single task.
SUBTREE_DEPTH = 2
MAX_DEPTH = 6

# This byte never occurs in UTF-8, so it can pad the initial context and mark the end of a text.
_BOUNDARY = b"\xff"


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram key for every byte and end-of-text marker, and each text's offsets into those keys."""
    binary_texts = texts.cast(pa.binary()).fill_null(b"")
    data, offsets = concat_bytes(
        pc.binary_join_element_wise(_BOUNDARY * depth, binary_texts, _BOUNDARY, b"")
    )
    sliding_windows = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)
    is_complete = np.ones(len(data), bool)
    is_complete[offsets[1:, None] - np.arange(1, depth + 1)] = False
    return (sliding_windows & (1 << 8 * (depth + 1)) - 1)[
        is_complete
    ], offsets - depth * np.arange(len(offsets))


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth, sorted by key in ascending order."""

    nodes: np.ndarray
    counts: np.ndarray
    """The number of zeros (row 0) and ones (row 1) observed at each node."""
    log_weighted: np.ndarray
    """The log of the weighted probability of the observed bits."""
    own_share: np.ndarray
    """The posterior weight of the node's KT estimate, as opposed to its children's estimates."""

    @classmethod
    def gather(
        cls, nodes: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None
    ) -> TreeLevel:
        """Build a level by aggregating counts and log probabilities per node. ``log_children`` is None for leaves."""
        unique_nodes, inverse = np.unique(nodes, return_inverse=True)
        zeros, ones = totals = np.stack(
            [np.bincount(inverse, row, len(unique_nodes)) for row in counts]
        )
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - log(pi)
        )
        if log_children is None:
            return cls(unique_nodes, totals, log_kt, np.ones(len(unique_nodes)))
        log_sum = np.logaddexp(
            log_kt, np.bincount(inverse, log_children, len(unique_nodes))
        )
        return cls(unique_nodes, totals, log_sum - log(2), np.exp(log_kt - log_sum))

    def parents(self) -> TreeLevel:
        return TreeLevel.gather(self.nodes >> 8, self.counts, self.log_weighted)

    def predict(
        self, nodes: np.ndarray, bits: np.ndarray, child_probability: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with the prediction from deeper levels."""
        index = np.searchsorted(self.nodes, nodes)
        kt_estimate = (self.counts[bits, index] + 0.5) / (
            self.counts[0, index] + self.counts[1, index] + 1
        )
        return (
            self.own_share[index] * kt_estimate
            + (1 - self.own_share[index]) * child_probability
        )


def summarise_subtrees(ngrams: pa.Table, depth: int) -> pa.Table:
    """Aggregate the n-gram counts of complete subtrees into statistics for their parent nodes."""
    roots = [levels[-1] for _, _, levels in _iter_bit_decisions(ngrams, depth)]
    parents, inverse = np.unique(
        np.concatenate([root.nodes >> 8 for root in roots]), return_inverse=True
    )
    root_stats = np.concatenate(
        [[*root.counts, root.log_weighted] for root in roots], axis=1
    )
    zeros, ones, log_children = (np.bincount(inverse, stat) for stat in root_stats)
    return pa.table(
        {"node": parents, "zeros": zeros, "ones": ones, "log_children": log_children}
    )


def build_upper_levels(summaries: pa.Table) -> list[TreeLevel]:
    """Build the levels above the subtrees, up to the roots, from the summaries of all subtrees."""
    node, zeros, ones, log_children = (
        summaries[name].to_numpy() for name in ("node", "zeros", "ones", "log_children")
    )
    levels = [TreeLevel.gather(node, np.stack([zeros, ones]), log_children)]
    while len(levels) < SUBTREE_DEPTH:
        levels.append(levels[-1].parents())
    return levels


def log10_probabilities(
    ngrams: pa.Table, depth: int, upper_levels: Sequence[TreeLevel]
) -> np.ndarray:
    """Return log10 P(byte | context) for each n-gram, mixed over all depths. The input must hold complete subtrees."""
    total = np.zeros(len(ngrams))
    for leaves, bits, levels in _iter_bit_decisions(ngrams, depth):
        probability = 0.0
        for height, level in enumerate([*levels, *upper_levels]):
            probability = level.predict(leaves >> 8 * height, bits, probability)
        total += np.log10(probability)
    return total


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[TreeLevel]]]:
    """For each of the eight bit positions, yield the n-grams' leaf keys and bits, and the subtree levels bottom-up."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["trained"].to_numpy()
    symbols, contexts = np.divmod(keys, 1 << 8 * depth)
    for shift in range(7, -1, -1):
        bits = symbols >> shift & 1
        leaves = (symbols | 256) >> (shift + 1) << 8 * depth | contexts
        levels = [
            TreeLevel.gather(
                leaves, np.stack([counts * (1 - bits), counts * bits]), None
            )
        ]
        while len(levels) <= depth - SUBTREE_DEPTH:
            levels.append(levels[-1].parents())
        yield leaves, bits, levels


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(lgamma, unique_values), float, len(unique_values))[inverse]
