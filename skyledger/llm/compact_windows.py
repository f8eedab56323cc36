"""Compact windows (Feng and Deng 2021; Peng, Wang and Deng 2023), and the interval arithmetic used to join them.

A passage is `span` consecutive shingles, identified by its start position. For a given hash function, all passages that
contain a node of a text's Cartesian tree and lie within that node's subtree have the node's hash as their minimum. A
text of n shingles therefore needs only about 2n / span windows to represent the MinHash of every passage.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import group_offsets, chain, concat_ranges

LOW_32_MASK = 2**32 - 1
HIGH_32_MASK = LOW_32_MASK << 32
# An odd multiplier and its inverse modulo 2^32.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)
PASSAGE_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class PassageRule:
    """Match criteria: passages of `words` words are near-duplicates if their Jaccard index is at least `threshold`.

    The index is computed on shingles. A passage is a candidate if `votes` of `hashes` hash functions agree on a source.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    votes: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.words < 2**15
            and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                f"{self} needs shingle_words <= words < 32768 and 1 <= votes <= hashes."
            )

    @property
    def span(self) -> int:
        return self.words - self.shingle_words + 1


class Windows(NamedTuple):
    """Compact windows: in text `owner`, passages starting in [`first`, `end`) have MinHash `value` at shingle `pivot`."""

    value: np.ndarray
    owner: np.ndarray
    pivot: np.ndarray
    first: np.ndarray
    end: np.ndarray


def build_compact_windows(
    shingles: np.ndarray, counts: np.ndarray, span: int, n_hashes: int
) -> Windows:
    """Build the windows for a batch of texts. Each hash function's windows cover every passage exactly once.

    The Cartesian trees of all texts are built together, top-down and level by level, until a subtree is shorter than a
    passage. Ties are broken by hashed position, which keeps the tree of a repetitive text shallow.
    """
    offsets = group_offsets(counts)
    tie_breaks = (
        concat_ranges(0, counts).astype(np.uint64) * HASH_MULTIPLIER & LOW_32_MASK
    )
    nodes = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)]
    for seed in np.arange(1, n_hashes + 1)[:, None]:
        hashes = chain(seed, shingles)
        keys = np.append(hashes & HIGH_32_MASK | tie_breaks, np.uint64(0))
        text_idx = np.arange(len(counts))
        left = np.zeros(len(counts), np.int64)
        right = counts
        while (fits_passage := right - left >= span).any():
            text_idx = text_idx[fits_passage]
            left = left[fits_passage]
            right = right[fits_passage]
            bounds = _interleave(offsets[text_idx] + left, offsets[text_idx] + right)
            min_keys = np.minimum.reduceat(keys[: bounds[-1] + 1], bounds)[::2]
            pivot = (min_keys * HASH_MULTIPLIER_INVERSE & LOW_32_MASK).astype(np.int64)
            first = np.maximum(left, pivot - span + 1)
            last = np.minimum(pivot, right - span)
            nodes.append(
                (hashes[offsets[text_idx] + pivot], text_idx, pivot, first, last + 1)
            )
            text_idx = np.repeat(text_idx, 2)
            left = _interleave(left, pivot + 1)
            right = _interleave(pivot, right)
    return Windows(*map(np.concatenate, zip(*nodes)))


class Intervals:
    """Half-open intervals of 32-bit positions, keyed by group id."""

    def __init__(self, group: np.ndarray, first: np.ndarray, end: np.ndarray):
        self._opens = np.sort(group << 32 | first)
        self._closes = np.sort(group << 32 | end)

    def depth(self, group: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Count the intervals that cover each position within its group."""
        key = group << 32 | position
        return np.searchsorted(self._opens, key, "right") - np.searchsorted(
            self._closes, key, "right"
        )

    def points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (group, position) pairs covered by any interval, in sorted order."""
        disjoint_starts = np.maximum(
            self._opens, np.concatenate([[0], self._closes[:-1]])
        )
        key = concat_ranges(disjoint_starts, self._closes - disjoint_starts)
        return key >> 32, key & LOW_32_MASK


def passage_jaccard(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    span: int,
) -> np.ndarray:
    """Compute the Jaccard index of the shingle sets for each pair of passages."""

    def count_distinct(passages: np.ndarray) -> np.ndarray:
        ordered = np.sort(passages, axis=1)
        return 1 + (ordered[:, 1:] != ordered[:, :-1]).sum(axis=1)

    similarity = np.empty(len(left_starts))
    offsets = np.arange(span)
    for batch_start in range(0, len(left_starts), PASSAGE_BATCH_SIZE):
        rows = slice(batch_start, batch_start + PASSAGE_BATCH_SIZE)
        left_batch = left[left_starts[rows, None] + offsets]
        right_batch = right[right_starts[rows, None] + offsets]
        union_size = count_distinct(np.hstack([left_batch, right_batch]))
        similarity[rows] = (
            count_distinct(left_batch) + count_distinct(right_batch) - union_size
        ) / union_size
    return similarity


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()
