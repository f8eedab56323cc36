"""MinHash signatures and Bayesian pruning of LSH candidate pairs (Satuluri and Parthasarathy 2012)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import (
    group_offsets,
    mix64,
    group_indices,
    portions,
    concat_ranges,
    run_start_mask,
)

# A signature keeps 16 bits of each MinHash, so a band of four is one 64-bit integer and needs no further hashing.
VALUES_PER_BAND = 4
VALUES_PER_STEP = 32
PAIR_BATCH_SIZE = 2**15
SHINGLE_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.
    `tolerance` bounds both the probability that a pair at the threshold shares no band and the posterior probability
    at which a pair is pruned. Pairs below the threshold never match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "The threshold and the tolerance must lie strictly between 0 and 1."
            )

    @property
    def bands(self) -> int:
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**VALUES_PER_BAND)
        )
        bands_per_step = VALUES_PER_STEP // VALUES_PER_BAND
        return bands_per_step * math.ceil(min_bands / bands_per_step)

    def least_agreements(self, n_compared: int) -> int:
        """Return the minimum number of matches among `n_compared` MinHash values needed to avoid pruning.

        With a uniform prior and m matches among n values, the similarity is Beta(m + 1, n - m + 1). Its mass above
        the threshold t equals the probability that Binomial(n + 1, t) is at most m.
        """
        trials, posterior = n_compared + 1, 0.0
        for n_matches in range(n_compared):
            log_prob = n_matches * math.log(self.threshold) + (
                trials - n_matches
            ) * math.log1p(-self.threshold)
            posterior += math.exp(math.log(math.comb(trials, n_matches)) + log_prob)
            if posterior >= self.tolerance:
                return n_matches
        return n_compared


def compute_signatures(
    shingles: np.ndarray, counts: np.ndarray, n_bands: int
) -> np.ndarray:
    """Return a MinHash signature of `n_bands` integers per text, or zeros for a text without shingles."""
    minhashes = np.zeros((n_bands * VALUES_PER_BAND, len(counts)), np.uint32)
    non_empty = np.flatnonzero(counts)
    offsets = group_offsets(counts)[non_empty]
    shingles32 = shingles.astype(np.uint32)
    for row, multiplier in zip(
        minhashes, mix64(np.arange(1, len(minhashes) + 1)).astype(np.uint32) | 1
    ):
        row[non_empty] = np.minimum.reduceat(shingles32 * multiplier, offsets)
    return np.ascontiguousarray(mix64(minhashes).astype(np.uint16).T).view(np.int64)


def iter_candidate_pairs(
    signatures: np.ndarray,
    band: np.ndarray,
    range_starts: np.ndarray,
    range_sizes: np.ndarray,
    min_matches: list[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with its range of candidate rows and yield the unpruned pairs in batches of bounded size.

    A pair is emitted only for its first shared band, so it appears once in the whole join. MinHash values are compared
    incrementally, and a pair is pruned as soon as its match count is below `min_matches` for that step.
    """
    minhashes = signatures.view(np.uint16).reshape(len(signatures), -1, VALUES_PER_STEP)
    for rows in portions(range_sizes, PAIR_BATCH_SIZE):
        left = rows.start + group_indices(range_sizes[rows])
        right = concat_ranges(range_starts[rows], range_sizes[rows])
        is_candidate = (signatures[left] == signatures[right]).argmax(axis=1) == band[
            left
        ]
        n_matches = np.zeros(len(left), np.int64)
        for step, required in enumerate(min_matches):
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate] + (
                minhashes[left, step] == minhashes[right, step]
            ).sum(axis=1)
            is_candidate = n_matches >= required
        yield left[is_candidate], right[is_candidate]


class ShingleSets:
    """Shingle sets for a small batch of texts, stored as bitsets over the shingles shared by at least two texts."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        sorted_shingles = shingles[order]
        text_idx = group_indices(counts)[order]
        is_distinct = run_start_mask(sorted_shingles, text_idx)
        text_idx = text_idx[is_distinct]
        is_run_start = run_start_mask(sorted_shingles[is_distinct])
        self._sizes = np.bincount(text_idx, minlength=len(counts))
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        bit_idx = np.cumsum(is_run_start[is_shared]) - 1
        self._bits = np.zeros(
            (len(counts), bit_idx.max(initial=0) // 64 + 1), np.uint64
        )
        np.add.at(
            self._bits,
            (text_idx[is_shared], bit_idx // 64),
            np.uint64(1) << (bit_idx % 64).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.zeros(len(left), np.int64)
        for start in range(0, self._bits.shape[1], SHINGLE_BATCH_SIZE // 64):
            bits = self._bits[:, start : start + SHINGLE_BATCH_SIZE // 64]
            intersection += np.bitwise_count(bits[left] & bits[right]).sum(
                axis=1, dtype=np.int64
            )
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)
