"""A run-length Burrows-Wheeler transform (BWT) index over a set of strings (Gagie, Navarro and Prezza 2018).

The index stores a constant number of integers per BWT run, so it is compact for repetitive strings. Matching
statistics are streamed from the suffix array samples at run boundaries, as in Boucher et al. 2021.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import (
    group_offsets,
    schedule_by_length,
    run_start_mask,
    find_runs,
)
from skyledger.llm.texts import TextBatch, sliding_uint64_view

# Terminator symbols: 0 ends the last string and 1 ends the others. Byte values are shifted past these.
N_END_SYMBOLS = 2


class Matches(NamedTuple):
    """The `length` bytes at each `position` also occur at `pointer`. Matches never cross string boundaries."""

    position: np.ndarray
    pointer: np.ndarray
    length: np.ndarray


class RunLengthIndex:
    def __init__(self, strings: TextBatch):
        self._ends = strings.bounds[1:] - 1
        self._sizes = strings.sizes
        symbols = strings.data.astype(np.uint16) + N_END_SYMBOLS
        symbols[self._ends], symbols[-1] = 1, 0
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self._run_rows, run_lengths = find_runs(bwt)
        self._end_rows = np.argsort(suffix_array[: len(strings)])
        self._before_ends = suffix_array[self._end_rows - 1]

        # LF mapping (one step backward in the text) maps each run to a block of rows. Blocks are ordered by symbol.
        by_symbol = np.argsort(bwt[self._run_rows], kind="stable")
        self._row_shift = np.empty_like(run_lengths)
        self._row_shift[by_symbol] = (
            group_offsets(run_lengths[by_symbol])[:-1] - self._run_rows[by_symbol]
        )

        # A run's first row therefore maps to the row right after the last row of the previous block.
        first_samples = suffix_array[self._run_rows]
        last_samples = suffix_array[self._run_rows + run_lengths - 1]
        self._jump_pointer = np.empty_like(run_lengths)
        self._jump_pointer[by_symbol] = (np.roll(last_samples[by_symbol], 1) - 1) % len(
            symbols
        )
        self._jump_length = common_prefix_lengths(
            strings, (first_samples - 1) % len(symbols), self._jump_pointer
        )

    @property
    def n_runs(self) -> int:
        return len(self._run_rows)

    def matching_statistics(self) -> Iterator[Matches]:
        """Traverse all strings backward, matching each suffix with its lexicographic predecessor.

        Within a run, both suffixes are preceded by the same byte, so the match extends by one. At the start of a run
        it resets to a stored sample. Suffixes sharing k bytes are connected by a chain of matches of at least k bytes.
        """
        order, active_counts = schedule_by_length(self._sizes)
        row = self._end_rows[order]
        position = self._ends[order]
        pointer = self._before_ends[order]
        length = np.zeros(len(order), np.int64)
        for n_active in active_counts:
            row = row[:n_active]
            position = position[:n_active] - 1
            run = self._run_rows.searchsorted(row, "right") - 1
            is_run_start = self._run_rows[run] == row
            pointer = np.where(
                is_run_start, self._jump_pointer[run], pointer[:n_active] - 1
            )
            length = np.where(
                is_run_start, self._jump_length[run], length[:n_active] + 1
            )
            row = row + self._row_shift[run]
            yield Matches(position, pointer, length)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique smallest symbol.

    Uses a variant of prefix doubling in which each round packs as many ranks as fit into a 64-bit sort key.
    """
    position_bits = len(symbols).bit_length()
    positions = np.arange(len(symbols), dtype=np.uint64)
    ranks = (np.cumsum(np.bincount(symbols) > 0) - 1).astype(np.uint64)[symbols]
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        n_fields = max(2, (64 - position_bits) // rank_bits)
        keys = ranks.copy()
        for field in range(1, n_fields):
            keys <<= rank_bits
            keys[: -field * prefix_length] |= ranks[field * prefix_length :]
        if n_fields * rank_bits + position_bits <= 64:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & (2**position_bits - 1)).view(np.int64)
            is_run_start = run_start_mask(keys >> position_bits)
        else:
            order = np.argsort(keys)
            is_run_start = run_start_mask(keys[order])
        if is_run_start.all():
            return order
        ranks[order], prefix_length = (
            np.cumsum(is_run_start) - 1,
            prefix_length * n_fields,
        )


def common_prefix_lengths(
    strings: TextBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length in bytes for each position pair, capped at the end of either string."""
    string_ends = np.repeat(strings.bounds[1:] - 1, np.diff(strings.bounds))
    max_lengths = np.minimum(string_ends[left] - left, string_ends[right] - right)
    windows = sliding_uint64_view(strings.raw)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(max_lengths)
    while len(active_pairs):
        offsets = lengths[active_pairs]
        diff_bits = (
            windows[left[active_pairs] + offsets]
            ^ windows[right[active_pairs] + offsets]
        )
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        lengths[active_pairs] = offsets + matched_bytes
        active_pairs = active_pairs[
            (matched_bytes == 8) & (offsets + 8 < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
