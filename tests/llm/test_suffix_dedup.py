import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.run_length_index import RunLengthIndex, build_suffix_array
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.texts import TextBatch
from tests.llm.corpora import (
    sort_rows,
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    make_text,
)


def brute_force_substring_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        raw = (text or "").encode()
        removed = np.zeros(len(raw), bool)
        for pos in range(len(raw) - length + 1):
            if raw[pos : pos + length] in seen:
                removed[pos : pos + length] = True
            seen.add(raw[pos : pos + length])
        n_spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        results[doc_id] = (
            len(raw),
            int(removed.sum()),
            n_spans,
            np.frombuffer(raw, np.uint8)[~removed].tobytes(),
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def summary(deduped_df):
    return sort_rows(
        deduped_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
        ).collect()
    )


@settings(max_examples=300)
@given(st.lists(st.text("ab\n\x00", max_size=25), min_size=1, max_size=6))
def test_matching_statistics_pair_each_suffix_with_its_predecessor(strings):
    batch = TextBatch.of(pa.array(strings))
    symbols = [
        symbol
        for string in strings
        for symbol in [*(ord(character) + 2 for character in string), 1]
    ]
    symbols[-1] = 0
    suffix_array = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array

    suffixes = [string[pos:] for string in strings for pos in range(len(string) + 1)]
    expected = [
        (pos, prev_pos, len(os.path.commonprefix([suffixes[pos], suffixes[prev_pos]])))
        for prev_pos, pos in zip(suffix_array, suffix_array[1:])
        if suffixes[pos]
    ]
    actual = [
        match
        for step in RunLengthIndex(batch).matching_statistics()
        for match in zip(*step)
    ]
    assert sorted(actual) == sorted(expected)


def test_index_size_is_nearly_constant_for_duplicate_strings():
    single_index, repeated_index = (
        RunLengthIndex(TextBatch.of(pa.array([make_text(100)] * copies)))
        for copies in (1, 50)
    )
    assert repeated_index.n_runs <= single_index.n_runs + 5


@pytest.mark.parametrize(
    ("length", "crowded_stretches"), [(100, 10_000), (100, 3), (14, 10_000)]
)
def test_substring_dedup_matches_brute_force(
    spark, any_route, length, crowded_stretches
):
    rng, line = random.Random(0), make_text(11, 1)
    rows = [
        *(
            (n, replace_random_words(make_text(150, 2), n % 5, n))
            for n in range(-5, 25)
        ),
        *(
            (100 + n, f"{make_text(n % 7, n % 3)}\n{line}\n{make_text(20, n)}")
            for n in range(60)
        ),
        *(
            (200 + n, "".join(rng.choices(["a" * 30, "ab" * 20, "é"], k=12)))
            for n in range(20)
        ),
        *(
            (300 + size, "0123456789" * 9 + "ABCDEFGHIJK"[: size - 90])
            for size in (99, 100, 101)
        ),
        (2**40, make_text(30_000, 999)[50_000:] + make_text(5000, 6) * 2),
        *make_edge_case_rows(),
    ]
    result_df = remove_repeated_bytes(
        make_corpus_df(spark, rows), length, crowded_stretches
    )
    assert summary(result_df) == sort_rows(brute_force_substring_dedup(rows, length))


def test_rows_with_null_or_conflicting_ids_are_unchanged_and_not_used_as_sources(spark):
    text = make_text(40)
    rows = [(None, text), (None, text), (1, text), (1, f"{text}!"), (2, text)]
    expected = [
        (doc_id, len(text.encode()), 0, 0, text.encode()) for doc_id, text in rows
    ]
    assert summary(remove_repeated_bytes(make_corpus_df(spark, rows))) == sort_rows(
        expected
    )
