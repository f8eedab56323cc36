"""Text batches stored in a single byte buffer, for vectorized word splitting and hashing."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    group_offsets,
    chain,
    mix64,
    to_numpy,
    portions,
    concat_ranges,
    sliding_reduce,
)

# Bytes of text a task processes at a time. Longer texts are never split, so peak memory scales with the longest text.
CHUNK_BYTES = 2**20

# Bit masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a single-byte pattern to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")


class ByteRanges(NamedTuple):
    """Byte ranges within a batch in ascending order, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Concatenated texts, where text i is `raw[bounds[i]:bounds[i + 1] - 1]`.

    Each text is terminated by a line feed, so no word or line spans two texts.
    """

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        return cls(concat_bytes(terminated), group_offsets(byte_sizes(terminated)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return type(self)(self.raw.lower(), self.bounds)

    def flags(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), bool)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged bytes in each text."""
        return np.add.reduceat(flags, self.bounds[:-1], dtype=np.int64)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> ByteRanges:
        return ByteRanges(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def words(self) -> ByteRanges:
        """Return the byte ranges of words, split on ASCII whitespace."""
        boundaries = np.flatnonzero(np.diff(self.flags(NOT_SPACE), prepend=False))
        return self.pieces(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> ByteRanges:
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.pieces(np.concatenate([[0], ends + 1])[:-1], ends)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each range. Ranges may overlap."""
        raw = self.raw
        return pa.array(
            [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def hashes(self, ranges: ByteRanges) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each range."""
        blocks = sliding_uint64_view(self.raw)
        sizes = ranges.ends - ranges.starts
        hashes = chain(
            sizes + 1, blocks[ranges.starts] & BYTE_MASKS[np.minimum(sizes, 8)]
        )
        multiblock_idx = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[multiblock_idx] - 1) // 8
        block_idx = concat_ranges(1, tail_counts)
        offsets = np.repeat(ranges.starts[multiblock_idx], tail_counts) + 8 * block_idx
        tail_blocks = (
            blocks[offsets]
            & BYTE_MASKS[
                np.minimum(
                    np.repeat(ranges.ends[multiblock_idx], tail_counts) - offsets, 8
                )
            ]
        )
        hashes[multiblock_idx] += np.add.reduceat(
            chain(mix64(tail_blocks), block_idx), group_offsets(tail_counts)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle of `width` lowercased words, and the shingle count per text.

        A text with at least one word but fewer than `width` produces a single shingle.
        """
        words = self.words()
        padded_bounds = group_offsets(np.maximum(words.counts, width))
        padded = np.full(padded_bounds[-1], GOLDEN_RATIO_64, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], words.counts)] = self.lower().hashes(
            words
        )
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        return (
            sliding_reduce(padded, width, chain)[
                concat_ranges(padded_bounds[:-1], counts)
            ],
            counts,
        )


def sliding_uint64_view(raw: bytes) -> np.ndarray:
    """Return a view whose element i is the eight bytes at offset i, zero-padded past the end."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


def byte_sizes(column: pa.Array) -> np.ndarray:
    return to_numpy(pc.binary_length(column).fill_null(0)).astype(np.int64)


def concat_bytes(column: pa.BinaryArray) -> bytes:
    """Concatenate all values of a column, which must not contain nulls."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(column)], column), b"")[
        0
    ].as_py()


def split_bytes(raw: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Split a buffer at the given offsets without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_chunks(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Split a text column into size-bounded chunks and yield the row slice and batch for each."""
    for row_slice in portions(byte_sizes(column) + 1, max_bytes):
        yield row_slice, TextBatch.of(column[row_slice])


def decode_utf8_lossy(raw: bytes | None) -> str:
    """Decode UTF-8, using replacement characters for invalid bytes. Null becomes an empty string."""
    return (raw or b"").decode(errors="replace")


def mask_non_ascii(text: str) -> str:
    """Replace each non-ASCII character with `?` so that case conversion preserves character offsets."""
    return text.encode("ascii", "replace").decode()
