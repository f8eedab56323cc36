import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.jaccard_join import cluster_near_duplicates, keep_one_per_cluster
from skyledger.llm.minhash import (
    SimilarityConfig,
    iter_candidate_pairs,
    compute_signatures,
)
from skyledger.llm.texts import TextBatch
from tests.llm.corpora import (
    sort_rows,
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    words,
)

ROWS = [
    *((n, replace_random_words(make_text(120, 1), n % 4, n)) for n in range(60)),
    *((100 + n, " ".join(words(400, 2)[8 * n : 8 * n + 150])) for n in range(25)),
    *((200 + n, f"{make_text(40, 3)} {make_text(60, 200 + n)}") for n in range(20)),
    (300, " ".join(words(104, 4))),
    (301, " ".join(words(104, 4)[:84])),
    (302, " ".join(words(104, 4)[25:])),
    (310, "Two words"),
    (311, " two\nWORDS "),
    (311, "same id, other text"),
    (None, replace_random_words(make_text(120, 1), 1, 77)),
    (None, make_text(30, 5)),
    (None, make_text(30, 5)),
    (320, replace_random_words(make_text(30_000, 999), 200, 1)),
    (321, None),
    *make_edge_case_rows(),
]


def brute_force_clusters(rows):
    """Compare all pairs and return each row's cluster (a set of row indices) and degree in the similarity graph."""
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return clusters, degrees


def min_doc_id(members):
    return min(
        (ROWS[member][0] for member in members if ROWS[member][0] is not None),
        default=None,
    )


@pytest.mark.parametrize("block_nodes", [1024, 7])
def test_clusters_and_degrees_match_brute_force(spark, block_nodes):
    clusters, degrees = brute_force_clusters(ROWS)
    expected = [
        (row[0], min_doc_id(members), len(members), degree)
        for row, members, degree in zip(ROWS, clusters, degrees)
    ]
    assert sort_rows(
        cluster_near_duplicates(
            make_corpus_df(spark, ROWS), block_nodes=block_nodes
        ).collect()
    ) == sort_rows(expected)


def test_keeps_one_row_per_cluster(spark):
    docs = make_corpus_df(spark, ROWS)
    deduplicated_df = keep_one_per_cluster(docs)
    clusters = {frozenset(members) for members in brute_force_clusters(ROWS)[0]}
    expected = [
        next(ROWS[n] for n in members if ROWS[n][0] == min_doc_id(members))
        for members in clusters
    ]
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_pruning_bound_is_where_posterior_crosses_tolerance():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def posterior(agreements, num_compared):
        density = grid**agreements * (1 - grid) ** (num_compared - agreements)
        return density[grid >= config.threshold].sum() / density.sum()

    for num_compared in (32, 64, 128):
        min_agreements = config.least_agreements(num_compared)
        assert (
            posterior(min_agreements - 1, num_compared)
            < config.tolerance
            <= posterior(min_agreements, num_compared)
        )


@pytest.mark.parametrize(("shared", "most_left"), [(80, 1), (30, 0.001)])
def test_signature_agreement_is_binomial_and_only_dissimilar_pairs_are_pruned(
    shared, most_left
):
    config, num_pairs = SimilarityConfig(), 2000
    texts = [
        " ".join(words(104, seed)[:size])
        for seed in range(num_pairs)
        for size in (104, shared + 4)
    ]
    signatures = compute_signatures(
        *TextBatch.of(pa.array(texts)).shingles(5), config.bands
    )
    minhashes = signatures.view(np.uint16)
    jaccard = shared / 100
    agreement = (minhashes[::2] == minhashes[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(jaccard, abs=0.005)
    assert agreement.std() == pytest.approx(
        math.sqrt(jaccard * (1 - jaccard) / 128), rel=0.1
    )

    band = np.repeat((signatures[::2] == signatures[1::2]).argmax(axis=1), 2)
    min_agreements = [
        config.least_agreements(num_compared) for num_compared in (32, 64, 96, 128)
    ]
    candidates = iter_candidate_pairs(
        signatures,
        band,
        np.arange(2 * num_pairs) + 1,
        np.tile([1, 0], num_pairs),
        min_agreements,
    )
    assert (
        int(most_left)
        <= sum(len(left) for left, _ in candidates) / num_pairs
        <= most_left
    )
