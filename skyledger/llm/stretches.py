"""Split a corpus into segments so that identical byte n-grams always fall in segments with the same anchor.

An n-gram's anchor is its minimizer (Roberts et al. 2004): the smallest hash among its substrings of length n / 3.
Consecutive n-grams usually share an anchor, and a segment is the text covered by one such run. Segments partitioned by
anchor can therefore be indexed independently without missing any match.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    MIX_MULTIPLIERS,
    mix64,
    concat_ranges,
    run_start_mask,
    sliding_reduce,
)
from skyledger.llm.texts import BYTE_MASKS, TextBatch, sliding_uint64_view

SEGMENT_DTYPE = np.dtype(
    [("slot", "u4"), ("anchor", "u4"), ("place", "i8"), ("start", "i4"), ("size", "i4")]
)
STRINGS_PER_BATCH = 2**15


class Segments(NamedTuple):
    """Each segment's 64-bit anchor, SEGMENT_DTYPE record and start offset in the text batch."""

    anchor: np.ndarray
    records: np.ndarray
    first: np.ndarray
    texts: TextBatch

    def take(self, indices: np.ndarray | slice) -> pa.Array:
        """Return the selected segments' bytes. Segments overlap, so together they are several times the input size."""
        return self.texts.cut(
            self.first[indices], self.first[indices] + self.records["size"][indices]
        )


def split_into_segments(
    texts: TextBatch,
    doc_order: np.ndarray,
    length: int,
    crowded: np.ndarray,
    n_buckets: int = 1,
) -> Segments:
    """Split texts into segments covering each `length`-byte n-gram once, and assign them to `n_buckets` by anchor.

    `crowded` lists the hot anchors (those shared by too many distinct segments) in ascending order. Each n-gram with a
    hot anchor becomes its own segment, anchored by a hash of all its bytes.
    """
    starts, counts, anchors = _anchor_runs(texts, length)
    if len(crowded):
        is_hot = crowded.take(np.searchsorted(crowded, anchors), mode="clip") == anchors
        hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
        anchors = np.concatenate(
            [
                anchors[~is_hot],
                texts.hashes(texts.pieces(hot_starts, hot_starts + length)),
            ]
        )
        starts = np.concatenate([starts[~is_hot], hot_starts])
        counts = np.concatenate([counts[~is_hot], np.ones_like(hot_starts)])
    text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    sizes = counts + length - 1
    fields = [
        (anchors >> 32) % n_buckets,
        anchors.astype(np.uint32),
        doc_order[text_indices],
        starts - texts.bounds[text_indices],
        sizes,
    ]
    return Segments(
        anchors,
        np.rec.fromarrays(fields, SEGMENT_DTYPE).view(np.ndarray),
        starts,
        texts,
    )


def _anchor_runs(
    texts: TextBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, n-gram count and anchor of each run of n-grams sharing a leftmost minimizer occurrence.

    The minimizer is at a different offset in each n-gram of a run, so a run never contains duplicate n-grams.
    """
    minimizer_length = max(1, length // 3)
    chunk_size = min(minimizer_length, 8)
    windows = sliding_uint64_view(texts.raw)
    ngram_counts = np.maximum(texts.sizes - length + 1, 0)
    mask_run_lengths = np.stack(
        [ngram_counts, texts.sizes + 1 - ngram_counts], axis=1
    ).ravel()
    is_ngram_start = np.repeat(np.tile([True, False], len(texts)), mask_run_lengths)[
        : max(0, len(texts.raw) - length)
    ]

    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for offset in range(0, len(is_ngram_start), STRINGS_PER_BATCH):
        is_valid = is_ngram_start[offset : offset + STRINGS_PER_BATCH]
        chunk_hashes = mix64(
            windows[offset : offset + len(is_valid) + length - chunk_size]
            & BYTE_MASKS[chunk_size]
        )
        hashes = chunk_hashes[minimizer_length - chunk_size :].copy()
        for shift in range(0, minimizer_length - chunk_size, chunk_size):
            hashes *= MIX_MULTIPLIERS[0]
            hashes += chunk_hashes[shift : shift + len(hashes)]
        minimizers = sliding_reduce(hashes, length - minimizer_length + 1, np.minimum)
        is_run_start = run_start_mask(minimizers, is_valid)
        is_run_start[1:] |= hashes[: len(is_valid) - 1] == minimizers[:-1]
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(is_valid))
        is_valid_run = is_valid[run_starts]
        runs.append(
            (
                offset + run_starts[is_valid_run],
                run_lengths[is_valid_run],
                minimizers[run_starts[is_valid_run]],
            )
        )
    starts, counts, anchors = map(np.concatenate, zip(*runs))
    return starts, counts, mix64(anchors)
