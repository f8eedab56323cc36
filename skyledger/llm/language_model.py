"""Document scoring with an n-gram model trained on the corpus itself and smoothed by deleted interpolation.

Held-out counts are leave-one-out: each training document's tokens are predicted from the counts of all the others.
The weights are therefore fitted on every training token, and only on training tokens. Tokens in the same bucket whose
estimates agree within a factor of two are pooled at their mean, so expectation-maximisation runs on a table whose size
is logarithmic in the corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import chain, to_numpy, group_indices
from skyledger.llm.frames import freeing_shuffles
from skyledger.llm.interpolation import (
    NgramStats,
    fit_weights,
    interpolate_probabilities,
)
from skyledger.llm.ngram_counts import (
    BLOCK_BYTES,
    NGRAMS_PER_PARTITION,
    TokenBlock,
    read_totals,
    materialize_blocks,
    materialize_totals,
)
from skyledger.llm.parcels import plan_shuffle_stages

SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, "
    "score DOUBLE"
)


@dataclass(frozen=True)
class _TrainingStats:
    order: int
    n_docs: int
    n_tokens: int
    n_words: int

    @property
    def uniform(self) -> float:
        """Uniform probability over the vocabulary plus one entry for all out-of-vocabulary words."""
        return 1 / (self.n_words + 1)


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `train_filter` is true, then score every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the log10
    probability of the text), `perplexity`, and `base_score` (an add-one unigram baseline). A training document is
    scored with its own counts in the model, so compare it only with other training documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null or empty text yields only
    the end token. Texts are never truncated, and rows with null or duplicate IDs are included. Without training rows,
    all words are out of vocabulary and every score is 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    blocks = materialize_blocks(docs, train_filter, block_bytes)
    agg_exprs = [
        F.sum("n_tokens"),
        F.count_if("trains"),
        F.sum(F.when(F.col("trains"), F.col("n_tokens"))),
    ]
    total_tokens, n_docs, n_tokens = (
        blocks.select(F.inline("docs")).agg(*agg_exprs).first()
    )
    totals = [
        materialize_totals(
            blocks, n, plan_shuffle_stages(spark, total_tokens, NGRAMS_PER_PARTITION)
        )
        for n in range(1, order + 1)
    ]
    training = _TrainingStats(
        order, n_docs, n_tokens or 0, totals[0].agg(F.sum("n_seen")).first()[0] or 0
    )
    responses = reduce(DataFrame.union, totals)
    weights = _learn_weights(blocks, responses, training)

    def score_block(block: TokenBlock, block_responses: pa.Table) -> pa.Table:
        counts = np.stack(
            [total for total, _ in _iter_ngram_counts(block, block_responses, order)]
        )
        stats = _build_ngram_stats(block, counts, training.n_tokens, training.n_docs)
        add_one_probs = (counts[0] + 1) / (training.n_tokens + training.n_words + 1)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.trains,
                "n_tokens": block.sizes,
                "n_known": block.per_document(counts[0] > 0),
                "train_tokens": np.full(len(block.sizes), training.n_tokens),
                "base_score": block.per_document(np.log10(add_one_probs)),
                "score": block.per_document(
                    np.log10(
                        interpolate_probabilities(stats, weights, training.uniform)
                    )
                ),
            }
        )

    scores = _apply_per_block(blocks, responses, score_block, SCORE_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _apply_per_block(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[TokenBlock, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(TokenBlock.read(block), block_responses)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _iter_ngram_counts(
    block: TokenBlock, responses: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the training count and block-local ID of the n-gram at each token."""
    for n, hashes in zip(range(1, order + 1), block.ngrams()):
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        yield read_totals(responses.filter(to_numpy(responses["order"]) == n))[
            ngram_ids
        ], ngram_ids


def _build_ngram_stats(
    block: TokenBlock, counts: np.ndarray, n_tokens: int | np.ndarray, n_docs: int
) -> NgramStats:
    """Pair n-gram counts with their context counts.

    Every token except the end token has a successor, so a context's count equals that of the (n-1)-gram ending at the
    previous token.
    """
    contexts = [
        np.broadcast_to(n_tokens, len(block.tokens)),
        *(block.previous(row, n_docs) for row in counts[:-1]),
    ]
    return NgramStats(counts, np.stack(contexts))


def _learn_weights(
    blocks: DataFrame, responses: DataFrame, training: _TrainingStats
) -> np.ndarray:
    sum_cols = [f"sum_{n}" for n in range(1, training.order + 1)]

    def pool_held_out_estimates(
        block: TokenBlock, block_responses: pa.Table
    ) -> pa.Table:
        doc_idx = group_indices(block.sizes)
        held_out_counts = []
        for total, ngram_ids in _iter_ngram_counts(
            block, block_responses, training.order
        ):
            doc_ngram_ids, _ = pd.factorize(chain(doc_idx, ngram_ids))
            held_out_counts.append(total - np.bincount(doc_ngram_ids)[doc_ngram_ids])
        stats = _build_ngram_stats(
            block,
            np.stack(held_out_counts),
            training.n_tokens - block.sizes[doc_idx],
            training.n_docs - 1,
        )
        train_idx = np.flatnonzero(block.trains[doc_idx])
        estimates = stats.estimates().take(train_idx, axis=1)
        buckets = stats.buckets()[train_idx]
        log2_bins = [
            np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
            for estimate in estimates
        ]
        pool_ids, keys = pd.factorize(reduce(chain, log2_bins, buckets + 1))
        pool_buckets = np.empty(len(keys), np.int64)
        pool_buckets[pool_ids] = buckets
        pool_sums = {
            name: np.bincount(pool_ids, estimate).astype(float)
            for name, estimate in zip(sum_cols, estimates)
        }
        return pa.table(
            {
                "pool": keys.view(np.int64),
                "bucket": pool_buckets,
                "n": np.bincount(pool_ids),
            }
            | pool_sums
        )

    schema = "pool BIGINT, bucket BIGINT, n BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in sum_cols
    )
    pools = _apply_per_block(
        blocks, responses, pool_held_out_estimates, schema
    ).groupBy("pool", "bucket")
    with freeing_shuffles(blocks.sparkSession):
        pools = (
            pools.agg(*(F.sum(name).alias(name) for name in ("n", *sum_cols)))
            .toArrow()
            .sort_by("pool")
        )
    n = to_numpy(pools["n"])
    components = np.stack(
        [
            np.full(len(n), training.uniform),
            *(to_numpy(pools[name]) / n for name in sum_cols),
        ]
    )
    return fit_weights(to_numpy(pools["bucket"]), components, n)
