"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) over batches of sequences.

The tokens of all sequences are concatenated, and `lengths` gives the length of each sequence. `features` has one row per
feature template and one column per token, and holds the feature id that the template assigns to that token.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from skyledger.llm.arrays import (
    group_offsets,
    schedule_by_length,
    find_consecutive_runs,
)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with `weights[feature, tag]` and `transitions[tag, next tag]`. Tag 0 is also the start state."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        tags: np.ndarray,
        shape: tuple[int, int],
        n_epochs: int = 60,
        learning_rate: float = 0.6,
        l2_penalty: float = 0.1,
    ) -> Self:
        """Maximise the L2-regularised conditional log-likelihood with Adam. `shape` is (n_features, n_tags)."""
        n_features, n_tags = shape
        one_hot_tags = np.eye(n_tags)[tags]
        prev_tags = np.roll(tags, 1)
        prev_tags[_timestep_indices(lengths)[0]] = 0
        observed_transitions = np.eye(n_tags)[prev_tags].T @ one_hot_tags
        flat_features = features.ravel().astype(np.intp)

        parameters = np.zeros((n_features + n_tags, n_tags))
        model = cls(parameters[:n_features], parameters[n_features:])
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for epoch in range(n_epochs):
            expected_tags, expected_transitions = model.expectations(features, lengths)
            errors = (one_hot_tags - expected_tags).T
            weight_grads = [
                np.bincount(flat_features, np.tile(error, len(features)), n_features)
                for error in errors
            ]
            gradient = (
                np.vstack(
                    [
                        np.transpose(weight_grads),
                        observed_transitions - expected_transitions,
                    ]
                )
                - l2_penalty * parameters
            )
            first_moment += 0.3 * (gradient - first_moment)
            second_moment += 0.3 * (gradient**2 - second_moment)
            parameters += (
                learning_rate
                * (1 - epoch / n_epochs)
                * first_moment
                / (np.sqrt(second_moment) + 1)
            )
        return cls(model.weights.astype(np.float32), model.transitions.copy())

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        steps = _timestep_indices(lengths)
        scores = self.emissions(features)
        potentials = np.exp(scores - scores[:, :1])
        exp_transitions = np.exp(self.transitions)
        forward = np.empty_like(potentials)
        incoming = np.empty_like(potentials)
        for step, indices in enumerate(steps):
            incoming[indices] = (
                forward[indices - 1] @ exp_transitions if step else exp_transitions[0]
            )
            joint = incoming[indices] * potentials[indices]
            forward[indices] = joint / joint.sum(axis=1, keepdims=True)
        marginals = forward.copy()
        expected_transitions = np.zeros_like(exp_transitions)
        for indices in reversed(steps[1:]):
            ratio = marginals[indices] / incoming[indices]
            expected_transitions += exp_transitions * (forward[indices - 1].T @ ratio)
            marginals[indices - 1] = forward[indices - 1] * (ratio @ exp_transitions.T)
        expected_transitions[0] += marginals[steps[0]].sum(axis=0)
        return marginals, expected_transitions

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most probable tags for each sequence using Viterbi decoding.

        Most tokens favour tag 0 by more than the transitions to and from another tag could gain. The best path must
        use tag 0 there, so even a very long sequence splits into short segments that are decoded as a batch.
        """
        scores = self.emissions(features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[0]
        ).max(axis=1).clip(min=0)
        candidate_masks = [
            scores[:, tag] + max_gain[tag] >= scores[:, 0]
            for tag in range(1, len(transitions))
        ]
        ambiguous_idx = np.flatnonzero(np.any(candidate_masks, axis=0))
        sequence_ends = group_offsets(lengths)[1:]
        sequence_idx = np.searchsorted(sequence_ends, ambiguous_idx, "right")
        segment_starts, segment_lengths = find_consecutive_runs(
            sequence_idx, ambiguous_idx
        )

        last_idx = segment_starts + segment_lengths - 1
        segment_scores = scores[ambiguous_idx].astype(float)
        has_next_token = (
            ambiguous_idx[last_idx] + 1 < sequence_ends[sequence_idx[last_idx]]
        )
        segment_scores[last_idx[has_next_token]] += transitions[:, 0]
        tags = np.zeros(len(scores), np.int8)
        tags[ambiguous_idx] = self._best_paths(segment_scores, segment_lengths)
        return tags

    def _best_paths(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        steps = _timestep_indices(lengths)
        best_scores: list[np.ndarray] = []
        for indices in steps:
            if best_scores:
                incoming = (
                    best_scores[-1][:, None, : len(indices)]
                    + self.transitions[:, :, None]
                ).max(axis=0)
            else:
                incoming = self.transitions[0][:, None]
            best_scores.append(
                incoming + np.ascontiguousarray(scores.take(indices, axis=0).T)
            )
        tags = np.zeros(len(scores), np.int8)
        next_tags = np.zeros(0, np.intp)
        for indices, score in zip(reversed(steps), reversed(best_scores)):
            score[:, : len(next_tags)] += self.transitions.take(next_tags, axis=1)
            tags[indices] = next_tags = score.argmax(axis=0)
        return tags


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, the flat token indices of the sequences that are still active."""
    order, active_counts = schedule_by_length(lengths)
    starts = group_offsets(lengths)[order]
    return [starts[:count] + step for step, count in enumerate(active_counts)]
