import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.encoder import Encoder, Vocabulary
from skyledger.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from skyledger.llm.tables import resolve_tokenizer_path
from skyledger.llm.tokenizing import tokenize_documents
from tests.llm.corpora import sort_rows, make_corpus_df, make_edge_case_rows, make_text

FRAGMENTS = [
    *"ab Z9\n\t.,'!é\u00a0\u0085\u2003日😀\x00",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "...",
    "\r\n",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(resolve_tokenizer_path()).with_name(name).read_text()
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(4000)]
    characters = map(chr, (*range(0, 0xD800, 7), *range(0xE000, 0x20000, 7)))
    texts += [f"a{character}'s {character}\n\n{character}" for character in characters]
    texts += [" \u00a0" * 10_000, "x" * 10_000]
    vocabulary = Vocabulary.of(tokenizer_json)
    assert bool(vocabulary.ranks) == name.startswith("byte")
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in Encoder(vocabulary).encode(pa.array(texts))] == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    subset_sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_bin_plan_is_optimal_where_best_fit_is_not():
    assert sum(n_bins for _, n_bins in plan_bins({3: 2, 2: 4}, 7)) == 2


def test_bin_plan_is_compact_and_near_optimal_for_large_corpus():
    histogram = {length: int(1e9 / length) for length in range(1, 513)}
    plan = list(plan_bins(histogram, 512))
    assert len(plan) < 2000
    assert (
        sum(n_bins for _, n_bins in plan)
        <= 1.0001 * sum(length * n for length, n in histogram.items()) / 512
    )


def test_packs_every_token_exactly_once(spark):
    rows = [
        *((n, make_text(5 + 7 * n % 90, n)) for n in range(80)),
        *make_edge_case_rows(),
        (None, "no id"),
        (3, "another third"),
    ]
    pieces_df = tokenize_documents(
        make_corpus_df(spark, rows), resolve_tokenizer_path(), 256
    )
    packed_df = pack_pieces(pieces_df, 256)
    actual = packed_df.collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -256))):
            start = max(0, end - 256)
            expected.append(
                (doc_id, piece_idx, start, end - start, ids[start:end].tobytes())
            )
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)

    sequences = defaultdict(bytes)
    for row in sorted(actual, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(sequences[row.sequence_id]) <= 4 * (256 - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert len(sequences) <= 1.02 * math.ceil(sum(row.length for row in actual) / 256)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_handles_invalid_lengths_and_column_name_collisions(spark):
    rows = [(None, "a", "b"), (0, "a", "b"), (4, "a", None), (4, "a", None)]
    pieces_df = spark.createDataFrame(rows, "length INT, offset STRING, rank STRING")
    expected = [
        (None, "b", None, None),
        (0, "b", None, None),
        (4, None, 0, 0),
        (4, None, 0, 4),
    ]
    assert sort_rows(pack_pieces(pieces_df, 8).collect()) == sort_rows(expected)
    with pytest.raises(ValueError, match="2 pieces are longer"):
        pack_pieces(pieces_df, 3)
