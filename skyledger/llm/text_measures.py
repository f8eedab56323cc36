"""Text metrics used by the quality rules, computed in a single pass over each text.

Words are delimited by ASCII whitespace and lines by line feeds; blank lines are ignored. Words and lines are
compared by 64-bit hash, and only within the same text.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.arrays import chain, group_indices, sliding_reduce, to_struct_array
from skyledger.llm.frames import text_bytes
from skyledger.llm.texts import ByteRanges, TextBatch, byte_class, iter_text_chunks

# Maps each character count metric to a lookup table of the leading bytes of the characters it counts.
CHARACTER_COUNTS = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.!?]"),
}
WORD_COUNTS = ("n_words", "n_letter_words", "n_top_word", "n_repeat_words")
LINE_COUNTS = (
    "n_lines",
    "n_dup_lines",
    "n_dup_line_words",
    "n_bullet_lines",
    "n_cut_lines",
)
TEXT_METRICS = (
    *WORD_COUNTS,
    *CHARACTER_COUNTS,
    *LINE_COUNTS,
    "n_blocked_words",
    "n_flagged_words",
)

LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
REPEAT_WINDOW = 3
BULLETS = ("-", "*", "•", "‣", "◦")


def text_metrics(
    text: Column, blocked_words: Sequence[str], flagged_words: Sequence[str] = ()
) -> Column:
    """Return a struct column with the fields in TEXT_METRICS.

    `n_repeat_words` counts words in trigrams that occur more than once, `n_top_word` occurrences of the most frequent
    word, `n_dup_lines` lines that duplicate an earlier line, and `n_cut_lines` lines that end in an ellipsis.
    """

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in TEXT_METRICS))
    def measure_texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_text_metrics(texts, blocked_words, flagged_words)
                for _, texts in iter_text_chunks(column)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    return measure_texts.asNondeterministic()(text_bytes(text))


def compute_text_metrics(
    texts: TextBatch, blocked_words: Sequence[str], flagged_words: Sequence[str] = ()
) -> pa.StructArray:
    words = texts.words()
    hashes = texts.hashes(words)
    return to_struct_array(
        **_word_counts(texts, words, hashes),
        **{
            name: texts.count(texts.flags(table))
            for name, table in CHARACTER_COUNTS.items()
        },
        **_line_counts(texts, words, hashes),
        **_count_listed_words(
            texts, n_blocked_words=blocked_words, n_flagged_words=flagged_words
        ),
    )


def _word_counts(
    texts: TextBatch, words: ByteRanges, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    text_idx = group_indices(words.counts)
    word_keys = chain(text_idx, hashes)
    has_letter = np.logical_or.reduceat(texts.flags(LETTER), words.starts)

    word_codes, _ = pd.factorize(word_keys)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_idx, np.bincount(word_codes)[word_codes])

    ngram_starts = np.flatnonzero(
        text_idx[: 1 - REPEAT_WINDOW] == text_idx[REPEAT_WINDOW - 1 :]
    )
    is_repeated_ngram = pd.Index(
        sliding_reduce(word_keys, REPEAT_WINDOW, chain)[ngram_starts]
    ).duplicated(keep=False)
    in_repeated_ngram = np.zeros(len(text_idx), bool)
    in_repeated_ngram[
        ngram_starts[is_repeated_ngram, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return {
        "n_words": words.counts,
        "n_letter_words": np.bincount(text_idx[has_letter], minlength=len(texts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": np.bincount(
            text_idx[in_repeated_ngram], minlength=len(texts)
        ),
    }


def _line_counts(
    texts: TextBatch, words: ByteRanges, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    lines = texts.lines()
    first_word = np.searchsorted(words.starts, lines.starts)
    end_word = np.searchsorted(words.starts, lines.ends)
    has_words = end_word > first_word
    text_idx = group_indices(lines.counts)[has_words]
    first_word = first_word[has_words]
    end_word = end_word[has_words]
    is_duplicate = pd.Index(
        chain(text_idx, texts.hashes(lines)[has_words])
    ).duplicated()
    last_word_end = words.ends[end_word - 1]
    suffix_hashes = texts.hashes(
        texts.pieces(
            np.maximum(last_word_end - 3, words.starts[end_word - 1]), last_word_end
        )
    )
    per_line = {
        "n_lines": np.ones(len(text_idx)),
        "n_dup_lines": is_duplicate,
        "n_dup_line_words": is_duplicate * (end_word - first_word),
        "n_bullet_lines": np.isin(hashes[first_word], _hash_words(BULLETS)),
        "n_cut_lines": np.isin(suffix_hashes, _hash_words(["...", "…"])),
    }
    return {
        name: np.bincount(text_idx, values, len(texts)).astype(np.int64)
        for name, values in per_line.items()
    }


def _count_listed_words(
    texts: TextBatch, **word_lists: Sequence[str]
) -> dict[str, np.ndarray]:
    """Count matches for each word list. Words here are runs of letters, ignoring case and adjacent punctuation."""
    boundaries = np.flatnonzero(np.diff(texts.flags(LETTER), prepend=False))
    letter_runs = texts.pieces(boundaries[0::2].copy(), boundaries[1::2].copy())
    hashes = pd.Index(texts.lower().hashes(letter_runs))
    text_idx = group_indices(letter_runs.counts)
    return {
        name: np.bincount(
            text_idx[hashes.isin(_hash_words(word_list))], minlength=len(texts)
        )
        for name, word_list in word_lists.items()
    }


def _hash_words(words: Sequence[str]) -> np.ndarray:
    batch = TextBatch.of(pa.array([" ".join(words)])).lower()
    return batch.hashes(batch.words())
