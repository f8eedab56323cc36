"""NumPy idioms for ragged data, used inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair."""
    return mix64(
        first.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
        + second.astype(np.uint64, copy=False)
    )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine every `width` consecutive values, by doubling. The two parts that are combined may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """The group number of each element, for groups of these sizes laid end to end."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers `start, ..., start + size - 1` of every start and size, laid end to end."""
    bounds = group_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before it."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the number of rows of each run of equal rows."""
    firsts = np.flatnonzero(run_start_mask(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def find_consecutive_runs(
    group: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the number of rows of each run of consecutive positions within a group."""
    return find_runs(group, position - np.arange(len(position)))


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most `limit`. A larger item is a portion of its own."""
    bounds = group_offsets(sizes)
    first = 0
    while first < len(sizes):
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, end)
        first = end


def schedule_by_length(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For walking many sequences at once: their order, longest first, and how many still run at each step."""
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)
