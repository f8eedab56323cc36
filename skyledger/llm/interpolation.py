"""Deleted interpolation (Jelinek and Mercer 1980): mixing n-gram estimates with weights learned on held-out counts.

The components are the uniform distribution and the maximum-likelihood estimates of orders 1 to n. Tokens are bucketed
by their longest context seen in training and by the log2 of that context's frequency, and each bucket has its own
weights. Orders with an unseen context get zero weight, so every mixture sums to one.
"""

from typing import NamedTuple

import numpy as np

FREQUENCY_BUCKETS = 64


class NgramStats(NamedTuple):
    """Training counts of each n-gram and its context, by order (rows) and token (columns)."""

    ngram: np.ndarray
    context: np.ndarray

    def estimates(self) -> np.ndarray:
        return self.ngram / np.maximum(self.context, 1)

    def buckets(self) -> np.ndarray:
        seen_orders = (self.context > 0).sum(axis=0)
        frequency = np.take_along_axis(
            self.context, np.maximum(seen_orders - 1, 0)[None], axis=0
        )[0]
        return seen_orders * FREQUENCY_BUCKETS + np.frexp(frequency)[1]


def fit_weights(
    buckets: np.ndarray,
    components: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Fit `weights[bucket, component]` by expectation-maximisation until the mean log-likelihood converges.

    Column j of `components` holds the component probabilities for `counts[j]` held-out tokens in bucket `buckets[j]`.
    Each usable component gets a pseudocount of one, so an empty bucket weights them equally.
    """
    n_components = len(components)
    n_buckets = n_components * FREQUENCY_BUCKETS
    usable = (
        np.arange(n_components)[:, None] <= np.arange(n_buckets) // FREQUENCY_BUCKETS
    )
    weights = usable / usable.sum(axis=0)
    log_likelihood = -np.inf
    while len(buckets):
        responsibilities = weights[:, buckets] * components
        probability = responsibilities.sum(axis=0)
        prev_log_likelihood = log_likelihood
        log_likelihood = np.average(np.log(probability), weights=counts)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        responsibilities *= counts / probability
        expected_counts = usable + np.stack(
            [np.bincount(buckets, row, n_buckets) for row in responsibilities]
        )
        weights = expected_counts / expected_counts.sum(axis=0)
    return weights.T


def interpolate_probabilities(
    stats: NgramStats, weights: np.ndarray, uniform_prob: float
) -> np.ndarray:
    token_weights = weights.T.take(stats.buckets(), axis=1)
    return token_weights[0] * uniform_prob + (
        token_weights[1:] * stats.estimates()
    ).sum(axis=0)
