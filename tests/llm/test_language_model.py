import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.interpolation import (
    FREQUENCY_BUCKETS,
    NgramStats,
    fit_weights,
    interpolate_probabilities,
)
from skyledger.llm.language_model import score_documents
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, words


def make_markov_text(seed, num_words=150):
    """Generate second-order Markov text, in which the previous two words mostly determine the next."""
    rng = random.Random(seed)
    vocabulary = words(25)
    word_ids = [0, 0]
    for _ in range(num_words):
        word_ids.append(
            (3 * word_ids[-1] + word_ids[-2] ** 2 + 1) % 25
            if rng.random() < 0.8
            else rng.randrange(25)
        )
    return " ".join(vocabulary[word_id] for word_id in word_ids[2:])


def extract_ngrams(text):
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return [
        [tuple(tokens[i - n : i + 1]) for i in range(2, len(tokens))] for n in range(3)
    ]


def count_ngrams(texts):
    ngrams = [
        ngram
        for text in texts
        for order_ngrams in extract_ngrams(text)
        for ngram in order_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def lookup_ngram_counts(ngrams, counts):
    count_pairs = [
        [(counts[0][ngram], counts[1][ngram[:-1]]) for ngram in order_ngrams]
        for order_ngrams in ngrams
    ]
    return np.array(count_pairs).transpose(2, 0, 1)


def fit_reference_model(texts):
    """Return counts, uniform probability and deleted-interpolation weights fitted per token, without pooling."""
    counts = count_ngrams(texts)
    uniform_prob = 1 / (1 + sum(len(ngram) == 1 for ngram in counts[0]))
    leave_one_out_counts = [
        lookup_ngram_counts(extract_ngrams(text), counts)
        - lookup_ngram_counts(extract_ngrams(text), count_ngrams([text]))
        for text in texts
    ]
    stats = NgramStats(*np.concatenate(leave_one_out_counts, axis=2))
    components = np.vstack(
        [np.full(stats.ngram.shape[1], uniform_prob), stats.estimates()]
    )
    return (
        counts,
        uniform_prob,
        fit_weights(stats.buckets(), components, np.ones(components.shape[1])),
    )


def test_scores_match_in_memory_reference_model(spark, any_route):
    rows = [
        *((n, make_markov_text(n)) for n in range(120)),
        *make_edge_case_rows(),
        (None, "No ID"),
        (1, "another first"),
    ]
    scored_rows = score_documents(
        make_corpus_df(spark, rows), F.col("doc_id") % 4 != 0, block_bytes=20_000
    ).collect()
    counts, uniform_prob, weights = fit_reference_model(
        [text for doc_id, text in rows if doc_id and doc_id % 4]
    )
    num_train_tokens = counts[1][()]
    rows_by_key = {(row.doc_id, row.n_tokens): row for row in scored_rows}
    assert len(scored_rows) == len(rows)
    for doc_id, text in rows:
        stats = NgramStats(*lookup_ngram_counts(extract_ngrams(text), counts))
        row = rows_by_key[doc_id, len(stats.ngram[0])]
        assert row.held_out == (not doc_id or doc_id % 4 == 0)
        assert (row.n_known, row.train_tokens) == (
            np.count_nonzero(stats.ngram[0]),
            num_train_tokens,
        )
        assert row.base_score == pytest.approx(
            np.log10((stats.ngram[0] + 1) / (num_train_tokens + 1 / uniform_prob)).sum()
        )
        assert row.score == pytest.approx(
            np.log10(interpolate_probabilities(stats, weights, uniform_prob)).sum(),
            rel=0.02,
        )
    held_out_rows = [row for row in scored_rows if row.held_out and row.n_tokens == 151]
    assert sum(row.score for row in held_out_rows) > 0.5 * sum(
        row.base_score for row in held_out_rows
    )


def test_interpolated_probabilities_sum_to_one_for_any_context():
    counts, uniform_prob, weights = fit_reference_model(
        [make_markov_text(seed, 40) for seed in range(10)]
    )
    vocabulary = [*(ngram[0] for ngram in counts[0] if len(ngram) == 1), "unknown"]
    for context in [
        ("start", "start"),
        tuple(vocabulary[:2]),
        ("unknown", vocabulary[0]),
        (vocabulary[0], "unknown"),
    ]:
        ngrams = [[(*context[2 - n :], word) for word in vocabulary] for n in range(3)]
        assert interpolate_probabilities(
            NgramStats(*lookup_ngram_counts(ngrams, counts)), weights, uniform_prob
        ).sum() == pytest.approx(1)


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.5, 0.5], [0.9, 0.1]])
    bucket = FREQUENCY_BUCKETS + 5
    weights = fit_weights(
        np.full(2, bucket),
        components,
        1e6 * np.array([0.25, 0.75]) @ components,
        tolerance=1e-12,
    )
    assert weights[bucket] == pytest.approx([0.25, 0.75], abs=1e-3)


def test_scores_are_zero_without_training_rows(spark):
    (row,) = score_documents(
        make_corpus_df(spark, [(1, "two words")]), F.lit(False), order=2
    ).collect()
    assert row[:7] == (1, True, 3, 0, 0, 0.0, 0.0)
    assert math.isclose(row.perplexity, 1)
