"""A linear-chain conditional random field (CRF) for BIO tagging.

Sequences are concatenated: ``features`` has one row per feature template and one column per token,
and ``is_start`` marks the first token of each sequence. Every sequence is implicitly preceded and
followed by an outside tag.
"""

from dataclasses import dataclass

import numpy as np

from abiloom.llm.training import minimise_with_adam

OUTSIDE, BEGIN, INSIDE = range(3)

# Added to the learned transitions so that a span cannot start with an inside tag.
_TRANSITION_MASK = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


@dataclass(frozen=True)
class Crf:
    """CRF model. ``weights`` holds each feature's begin and inside scores; outside scores 0."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        tags: np.ndarray,
        n_features: int,
        steps: int = 60,
        penalty: float = 0.3,
    ) -> "Crf":
        """Maximise the conditional log-likelihood of ``tags`` with an L2 ``penalty``."""
        chains = _Chains(is_start)
        one_hot = np.eye(3)[tags]
        observed = one_hot[:-1][~is_start[1:]].T @ one_hot[
            ~is_start
        ] + chains.at_frames(one_hot)

        def build_model(params: np.ndarray) -> "Crf":
            return cls(
                params[9:].reshape(2, n_features),
                params[:9].reshape(3, 3) + _TRANSITION_MASK,
            )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            marginals, expected = build_model(params)._expectations(features, chains)
            errors = (marginals - one_hot).T[BEGIN:]
            weight_grads = [
                sum(np.bincount(row, e, n_features) for row in features) for e in errors
            ]
            return (
                np.concatenate([(expected - observed).ravel(), *weight_grads])
                + penalty * params
            )

        return build_model(
            minimise_with_adam(
                compute_gradient, np.zeros(9 + 2 * n_features), steps, rate=0.4
            )
        )

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and tag."""
        scores = [sum(weights[row] for row in features) for weights in self.weights]
        return np.column_stack([np.zeros(features.shape[1]), *scores])

    def viterbi(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the most probable tag sequence.

        A span on the best path scores at least as much as tagging the same tokens outside. Tokens
        that belong to no such segment, even assuming the best transitions, must be outside and are
        pruned. Only the remaining segments are decoded, which does not change the result.
        """
        emissions = self.emissions(features)
        allowed = self.transitions[_TRANSITION_MASK == 0]
        max_scores = (
            np.maximum(emissions[:, BEGIN], emissions[:, INSIDE]) + allowed.max()
        )
        is_candidate = _find_span_candidates(
            max_scores - self.transitions[0, 0], np.ptp(allowed)
        )
        tags = np.zeros(len(is_start), np.int8)
        is_segment_start = is_start | np.diff(is_candidate, prepend=False)
        tags[is_candidate] = self._best_paths(
            emissions[is_candidate], _Chains(is_segment_start[is_candidate])
        )
        return tags

    def _best_paths(self, emissions: np.ndarray, chains: "_Chains") -> np.ndarray:
        best = emissions + self.transitions[OUTSIDE]
        backpointers = np.zeros(emissions.shape, np.int8)
        for tokens in chains.later_steps:
            paths = best[tokens - 1, :, None] + self.transitions
            best[tokens], backpointers[tokens] = paths.max(axis=1) + emissions[
                tokens
            ], paths.argmax(1)
        tags = (best + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for tokens in reversed(chains.later_steps):
            tags[tokens - 1] = backpointers[tokens, tags[tokens]]
        return tags

    def _expectations(
        self, features: np.ndarray, chains: "_Chains"
    ) -> tuple[np.ndarray, ...]:
        """Compute per-token tag marginals and expected transition counts by forward-backward."""
        emissions = self.emissions(features)
        exp_transitions = np.exp(self.transitions)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = _normalize_rows(exp_emissions * exp_transitions[OUTSIDE])
        backward = np.tile(exp_transitions[:, OUTSIDE], (len(exp_emissions), 1))
        for tokens in chains.later_steps:
            forward[tokens] = _normalize_rows(
                forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
            )
        for tokens in reversed(chains.later_steps):
            backward[tokens - 1] = _normalize_rows(
                (backward[tokens] * exp_emissions[tokens]) @ exp_transitions.T
            )
        non_initial = np.flatnonzero(~chains.firsts)
        before = forward[non_initial - 1]
        after = (backward * exp_emissions)[non_initial]
        after /= (before @ exp_transitions * after).sum(axis=1, keepdims=True)
        marginals = _normalize_rows(forward * backward)
        return marginals, before.T @ after * exp_transitions + chains.at_frames(
            marginals
        )


class _Chains:
    """Token indices of concatenated sequences, grouped by time step for vectorized processing."""

    def __init__(self, is_start: np.ndarray) -> None:
        self.firsts, self.later_steps = is_start, []
        has_next = np.append(~is_start[1:], False)
        tokens = np.flatnonzero(is_start)
        while len(tokens := tokens[has_next[tokens]] + 1):
            self.later_steps.append(tokens)

    def at_frames(self, tag_probs: np.ndarray) -> np.ndarray:
        """Count transitions from and to the implicit outside tags at sequence boundaries."""
        counts = np.zeros((3, 3))
        counts[OUTSIDE] += tag_probs[self.firsts].sum(axis=0)
        counts[:, OUTSIDE] += tag_probs[np.roll(self.firsts, -1)].sum(axis=0)
        return counts


def _find_span_candidates(gains: np.ndarray, slack: float) -> np.ndarray:
    """Return a mask of the tokens in any segment whose ``gains`` sum to at least ``-slack``."""
    prefix_sums = np.concatenate([[0], np.cumsum(gains)])
    min_before = np.minimum.accumulate(prefix_sums[:-1])
    max_after = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
    return max_after - min_before >= -slack


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
