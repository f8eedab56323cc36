"""Exact similarity join of passages within a single task.

A shingle is live if it occurs in both an open (query) segment and an earlier source in the same tile. Only live shingles
can be shared, which prunes most passages up front. The rest are paired by their rarest live shingles (a prefix filter).
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import (
    group_offsets,
    chain,
    group_indices,
    portions,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from skyledger.llm.compact_windows import (
    LOW_32_MASK,
    PASSAGE_BATCH_SIZE,
    PassageRule,
    passage_jaccard,
)

PAIR_BATCH_SIZE = 2**19
MANY_POSTINGS = 2**8
EXCLUDED_SENTINEL = LOW_32_MASK


class Segments(NamedTuple):
    """Runs of `counts` shingles, sorted by `tile` and `place`. Open segments are queries; the rest are sources."""

    shingles: np.ndarray
    counts: np.ndarray
    tile: np.ndarray
    place: np.ndarray
    is_open: np.ndarray


def join_passages(
    stretches: Segments, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Match each query passage to at most one earlier source in its tile and return both start offsets in `shingles`."""
    shingles, counts, tile, place, is_open = stretches
    doc_rank = np.cumsum(run_start_mask(tile, place))
    terms = _Terms(
        chain(np.repeat(tile, counts), shingles), counts, doc_rank, is_open, rule.span
    )
    starts = terms.starts
    segment_idx = group_indices(counts - rule.span + 1)
    size = terms.total(np.ones(len(shingles), np.int64))
    n_live = terms.total(terms.live.astype(np.int64))

    # Two shingle sets of sizes a and b reach the threshold if their overlap is at least this fraction of a + b.
    overlap_ratio = rule.threshold / (1 + rule.threshold) - 1e-12
    join_side = (2 * np.cumsum(run_start_mask(tile)) + is_open)[segment_idx]
    eligible = n_live / size >= rule.threshold
    min_size = np.full(join_side.max() + 2, LOW_32_MASK)
    np.minimum.at(min_size, join_side[eligible], size[eligible])
    n_probes = (
        n_live
        - np.ceil(overlap_ratio * (size + min_size[join_side ^ 1])).astype(np.int64)
        + 1
    )
    queries, sources = (
        np.flatnonzero(eligible & (n_probes > 0) & (is_open[segment_idx] == flag))
        for flag in (True, False)
    )
    if not (len(queries) and len(sources)):
        return starts[:0], starts[:0]

    # Deduplicate sources by size and live shingles: the earliest matches everything a later one would.
    signature = chain(
        terms.total(terms.hashes.view(np.int64) * terms.live)[sources], size[sources]
    )
    sources = sources[np.sort(np.unique(signature, return_index=True)[1])]
    query_idx, probe, query_sketch = terms.rarest(starts[queries], n_probes[queries])
    source_idx, term, source_sketch = terms.rarest(starts[sources], n_probes[sources])
    postings = np.sort(term << 32 | source_idx)
    n_earlier = np.searchsorted(
        doc_rank[segment_idx[sources]], doc_rank[segment_idx[queries]]
    )

    def find_earlier_postings(
        query_idx: np.ndarray, probe: np.ndarray, postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(postings, probe << 32), np.searchsorted(
            postings, probe << 32 | n_earlier[query_idx]
        )

    def search(
        query_idx: np.ndarray, probe: np.ndarray, postings: np.ndarray
    ) -> np.ndarray:
        """Scan postings in doubling steps until each passage has a match or its postings are exhausted."""
        cursor, end = find_earlier_postings(query_idx, probe, postings)
        match_idx = np.full(len(queries), len(sources))
        step = 1
        while (active := (cursor < end) & (match_idx[query_idx] == len(sources))).any():
            query_idx = query_idx[active]
            cursor = cursor[active]
            end = end[active]
            n_read = np.minimum(end - cursor, step)
            for rows in portions(n_read, PAIR_BATCH_SIZE):
                a = np.repeat(query_idx[rows], n_read[rows])
                b = postings[concat_ranges(cursor[rows], n_read[rows])] & LOW_32_MASK
                max_overlap = (
                    n_live[queries[a]]
                    + n_live[sources[b]]
                    - np.bitwise_count(query_sketch[a] ^ source_sketch[b])
                ) // 2
                pairs = np.unique(
                    (a << 32 | b)[
                        max_overlap
                        >= overlap_ratio * (size[queries[a]] + size[sources[b]])
                    ]
                )
                a, b = pairs >> 32, pairs & LOW_32_MASK
                similarity = passage_jaccard(
                    shingles,
                    starts[queries[a]],
                    shingles,
                    starts[sources[b]],
                    rule.span,
                )
                np.minimum.at(
                    match_idx,
                    a,
                    np.where(similarity >= rule.threshold, b, len(sources)),
                )
            cursor, step = cursor + n_read, 2 * step
        return match_idx

    # Prefixes are sized for the tile's smallest passage, so one repetitive text extends them to very common shingles.
    # Searching one source size at a time needs fewer probes, pruning unmatched passages before they scan all postings.
    cursor, end = find_earlier_postings(query_idx, probe, postings)
    prune_mask = np.bincount(query_idx, end - cursor, len(queries)) > MANY_POSTINGS
    n_live_remaining = n_live[queries[query_idx]] - concat_ranges(
        0, np.bincount(query_idx)
    )
    posting_sizes = size[sources[postings & LOW_32_MASK]]
    for source_size in np.unique(posting_sizes)[::-1]:
        selected = np.flatnonzero(prune_mask[query_idx])
        selected = selected[
            np.minimum(n_live_remaining[selected], source_size)
            >= overlap_ratio * (size[queries[query_idx[selected]]] + source_size)
        ]
        prune_mask &= search(
            query_idx[selected], probe[selected], postings[posting_sizes == source_size]
        ) == len(sources)

    selected = ~prune_mask[query_idx]
    match_idx = search(query_idx[selected], probe[selected], postings)
    matched = match_idx < len(sources)
    return starts[queries[matched]], starts[sources[match_idx[matched]]]


class _Terms:
    """Tile-specific shingle `hashes` for a set of segments, and the `starts` of all their passages."""

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        doc_rank: np.ndarray,
        is_open: np.ndarray,
        span: int,
    ):
        self.hashes = hashes
        self.starts = concat_ranges(group_offsets(counts)[:-1], counts - span + 1)
        self._span = span
        self._order = order = np.argsort(hashes, kind="stable")
        sorted_hashes = hashes[order]
        segment_idx = group_indices(counts)[order]
        run_starts, self._uses = find_runs(sorted_hashes)
        doc_rank = doc_rank[segment_idx]
        is_open = is_open[segment_idx]
        first_source = np.repeat(
            np.minimum.reduceat(np.where(is_open, LOW_32_MASK, doc_rank), run_starts),
            self._uses,
        )
        last_query = np.repeat(
            np.maximum.reduceat(np.where(is_open, doc_rank, 0), run_starts), self._uses
        )
        self.live = np.empty(len(hashes), bool)
        self.live[order] = np.where(
            is_open, first_source < doc_rank, last_query > doc_rank
        )
        is_repeat = (sorted_hashes[1:] == sorted_hashes[:-1]) & (np.diff(order) < span)
        self._repeats = order[:-1][is_repeat], order[1:][is_repeat]

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the distinct shingles in each passage."""
        prev_pos, repeat_pos = self._repeats
        prefix_sums = group_offsets(weights)
        overcount_deltas = np.zeros(len(weights), np.int64)
        np.add.at(
            overcount_deltas,
            np.maximum(repeat_pos - self._span + 1, 0),
            weights[repeat_pos],
        )
        np.subtract.at(overcount_deltas, prev_pos + 1, weights[repeat_pos])
        return (
            prefix_sums[self.starts + self._span]
            - prefix_sums[self.starts]
            - np.cumsum(overcount_deltas)[self.starts]
        )

    def rarest(
        self, starts: np.ndarray, prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (passage index, rank) pairs for each passage's `prefix_lengths` rarest live shingles, plus its sketch.

        The Hamming distance between two 64-bit sketches is a lower bound on the number of differing live shingles.
        """
        rank_of_term = np.empty(len(self._uses), np.int64)
        rank = np.empty(len(self.hashes), np.int64)
        rank_of_term[np.argsort(self._uses, kind="stable")] = np.arange(len(self._uses))
        rank[self._order] = np.repeat(rank_of_term, self._uses)
        rank[~self.live] = EXCLUDED_SENTINEL
        results = []
        for batch_start in range(0, len(starts), PASSAGE_BATCH_SIZE):
            rows = slice(batch_start, batch_start + PASSAGE_BATCH_SIZE)
            ranks = np.sort(rank[starts[rows, None] + np.arange(self._span)], axis=1)
            distinct_live = (np.diff(ranks, axis=1, prepend=-1) > 0) & (
                ranks != EXCLUDED_SENTINEL
            )
            passage, column = np.nonzero(
                distinct_live
                & (np.cumsum(distinct_live, axis=1) <= prefix_lengths[rows, None])
            )
            sketch = np.bitwise_xor.reduce(
                distinct_live.astype(np.uint64) << (ranks & 63).view(np.uint64), axis=1
            )
            results.append((batch_start + passage, ranks[passage, column], sketch))
        return tuple(map(np.concatenate, zip(*results)))
