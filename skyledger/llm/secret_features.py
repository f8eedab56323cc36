"""Tokenization and feature extraction for the secret tagger: token shape, neighbouring tokens and file kind.

A token is a run of letters, digits and `+/_-`, or any other single non-whitespace character.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import group_offsets, to_numpy, group_indices, concat_ranges
from skyledger.llm.texts import (
    NOT_SPACE,
    ByteRanges,
    TextBatch,
    byte_class,
    split_bytes,
)

WORD_BYTE = byte_class(rb"[A-Za-z0-9+/_\x80-\xFF-]")
ASSIGNMENT_BYTE = byte_class(rb"[=:]")
BRACKET_BYTE = byte_class(rb"[(){};]")
# A token's shape is a bitmask of these byte classes. The last distinguishes other letters from hexadecimal ones.
SHAPE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[+/_-]",
    rb"[\x80-\xFF]",
    rb"[g-zG-Z]",
)
SHAPE_BITS = bytes(
    sum(is_member << bit for bit, is_member in enumerate(flags))
    for flags in zip(*map(byte_class, SHAPE_CLASSES))
)
LENGTH_BIN_EDGES = (2, 4, 6, 8, 12, 16, 20, 32, 48)
MIXING_BIN_EDGES = (0.01, 0.15, 0.3, 0.45)
DENSITY_BIN_EDGES = (0.04, 0.12)

# Identifier suffixes, grouped by what they indicate about the value that follows.
NAME_SUFFIXES = (
    ("password", "passwd", "pwd", "pass", "passphrase", "passwort"),
    ("secret", "token", "credential", "credentials", "auth"),
    ("key",),
    ("bearer", "basic", "authorization"),
    (
        "id",
        "name",
        "user",
        "host",
        "url",
        "path",
        "file",
        "version",
        "date",
        "type",
        "port",
    ),
)
# Prefixes of API keys for well-known services, JSON Web Tokens and Base64-encoded DER keys.
KEY_PREFIXES = tuple(
    "AKIA ASIA AIza ghp_ gho_ glpat- hf_ npm_ sk- sk_live_ xoxb- eyJ MII".split()
)

N_LENGTH_BINS = len(LENGTH_BIN_EDGES) + 1
N_SHAPES = 2 ** len(SHAPE_CLASSES)
# A token's word class is its ASCII code for punctuation, otherwise one of these. 0 marks a line boundary.
PLAIN_WORD = 1
PREFIXED_KEY = 2
FIRST_NAME_GROUP = 3
N_WORD_CLASSES = 128
N_NAME_CLASSES = len(NAME_SUFFIXES) + 1
N_FILE_KINDS = 2 * (len(DENSITY_BIN_EDGES) + 1)


class Tokens(NamedTuple):
    pieces: ByteRanges
    line_sizes: np.ndarray
    features: np.ndarray
    n_features: int


def tokenize(texts: TextBatch) -> Tokens:
    """Tokenize a batch and extract features for each token. Each line is one sequence."""
    in_word = texts.flags(WORD_BYTE)
    non_space = texts.flags(NOT_SPACE)
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    ranges = texts.pieces(
        np.flatnonzero(non_space & ~continues_word[:-1]),
        np.flatnonzero(non_space & ~continues_word[1:]) + 1,
    )
    line_sizes = np.diff(np.searchsorted(ranges.starts, texts.lines().ends), prepend=0)

    token_bytes = texts.data[non_space].tobytes()
    vocabulary = split_bytes(
        token_bytes, group_offsets(ranges.ends - ranges.starts)
    ).dictionary_encode()
    token_ids = to_numpy(vocabulary.indices).astype(np.intp)
    shape, length_bin, mixing_bin, word_class = (
        values.astype(np.int16)[token_ids]
        for values in _token_attributes(vocabulary.dictionary)
    )
    no_space_before = non_space[ranges.starts - 1].astype(np.int16)
    file_kind = _classify_file_kinds(texts, ranges.counts).astype(np.int16)[
        group_indices(ranges.counts)
    ]

    n_before = concat_ranges(0, line_sizes)
    n_after = np.repeat(line_sizes, line_sizes) - 1 - n_before

    def get_neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values, -offset) * (
            n_after >= offset if offset > 0 else n_before >= -offset
        )

    keyword_group = _preceding_keyword_groups(word_class, n_before)
    templates = [
        (shape * N_LENGTH_BINS + length_bin, N_SHAPES * N_LENGTH_BINS),
        (
            mixing_bin * N_LENGTH_BINS + length_bin,
            (len(MIXING_BIN_EDGES) + 1) * N_LENGTH_BINS,
        ),
        (word_class * 2 + no_space_before, N_WORD_CLASSES * 2),
        (get_neighbour(word_class, -1) * 2 + no_space_before, N_WORD_CLASSES * 2),
        (
            get_neighbour(word_class, 1) * 2 + get_neighbour(no_space_before, 1),
            N_WORD_CLASSES * 2,
        ),
        (get_neighbour(word_class, -2), N_WORD_CLASSES),
        (get_neighbour(word_class, -3), N_WORD_CLASSES),
        (get_neighbour(shape, -1) * 2 + no_space_before, N_SHAPES * 2),
        (get_neighbour(shape, 1) * 2 + get_neighbour(no_space_before, 1), N_SHAPES * 2),
        (keyword_group * N_SHAPES + shape, N_NAME_CLASSES * N_SHAPES),
        (file_kind * N_NAME_CLASSES + keyword_group, N_FILE_KINDS * N_NAME_CLASSES),
    ]
    feature_offsets = group_offsets([size for _, size in templates]).tolist()
    features = np.stack(
        [values + offset for (values, _), offset in zip(templates, feature_offsets)]
    )
    return Tokens(ranges, line_sizes, features, feature_offsets[-1])


def _token_attributes(vocabulary: pa.BinaryArray) -> tuple[np.ndarray, ...]:
    """Return each distinct token's shape, binned length, binned byte class transition rate and word class."""
    words = TextBatch.of(vocabulary)
    starts = words.bounds[:-1]
    bits = np.frombuffer(words.raw.translate(SHAPE_BITS), np.uint8)
    shape = np.bitwise_or.reduceat(bits, starts)
    char_class = bits & 0b111
    next_class = np.roll(char_class, -1)
    transitions = words.count(
        (char_class != next_class) & (char_class > 0) & (next_class > 0)
    )

    word_class = np.where(
        shape > 0, PLAIN_WORD, np.maximum(words.data[starts], ord(" "))
    )
    lowercased = split_bytes(words.lower().raw, words.bounds)
    for group, suffixes in enumerate(NAME_SUFFIXES, FIRST_NAME_GROUP):
        for suffix in suffixes:
            word_class[to_numpy(pc.ends_with(lowercased, f"{suffix}\n"))] = group
    for prefix in KEY_PREFIXES:
        word_class[
            to_numpy(pc.starts_with(vocabulary, prefix))
            & (words.sizes >= len(prefix) + 12)
        ] = PREFIXED_KEY
    return (
        shape,
        np.digitize(words.sizes, LENGTH_BIN_EDGES),
        np.digitize(transitions / words.sizes, MIXING_BIN_EDGES),
        word_class,
    )


def _preceding_keyword_groups(
    word_class: np.ndarray, n_before: np.ndarray
) -> np.ndarray:
    """Return the 1-based group of the nearest keyword in the previous four tokens on the same line, or 0 if none."""
    position = np.arange(len(word_class))
    is_keyword = (word_class >= FIRST_NAME_GROUP) & (
        word_class < FIRST_NAME_GROUP + len(NAME_SUFFIXES)
    )
    prev_keyword = np.roll(np.maximum.accumulate(position * is_keyword), 1)
    in_window = (
        is_keyword[prev_keyword]
        & (prev_keyword < position)
        & (position - prev_keyword <= np.minimum(n_before, 4))
    )
    return (word_class[prev_keyword] - FIRST_NAME_GROUP + 1) * in_window


def _classify_file_kinds(texts: TextBatch, n_tokens: np.ndarray) -> np.ndarray:
    """Distinguish prose from config files and code by the density of assignments and brackets in each text."""
    assignment_density, bracket_density = (
        texts.count(texts.flags(table)) / (n_tokens + 1)
        for table in (ASSIGNMENT_BYTE, BRACKET_BYTE)
    )
    return 2 * np.digitize(assignment_density, DENSITY_BIN_EDGES) + (
        bracket_density > DENSITY_BIN_EDGES[0]
    )
