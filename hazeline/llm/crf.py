"""A linear-chain conditional random field with two labels (Lafferty et al., ICML 2001)."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Chain = Sequence[tuple[Collection[str], bool]]

CHUNK_LENGTH = 64


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF. A label sequence scores ``transitions[a][b]`` for each pair of adjacent labels
    a and b, plus the feature ``weights`` of all positions labelled true.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, feature_sets: Sequence[Collection[str]]) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to false."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions
        false_score = true_score = 0.0
        backpointers = []
        for i, features in enumerate(feature_sets):
            if i:
                path_scores = (false_score + stay_false, true_score + to_false), (
                    false_score + to_true,
                    true_score + stay_true,
                )
                backpointers.append(
                    [from_true > from_false for from_false, from_true in path_scores]
                )
                false_score, true_score = map(max, path_scores)
            true_score += math.fsum(
                [self.weights.get(feature, 0.0) for feature in features]
            )
        labels = [true_score > false_score] if feature_sets else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_chain_model(
    chains: Sequence[Chain], l2_penalty: float = 0.1, num_steps: int = 150
) -> ChainModel:
    """Fit a CRF to labelled chains by maximising the L2-regularised log-likelihood with RMSProp.

    Each step iterates once per position of the longest chain, so long chains are split into chunks.
    """
    chunks = [
        chain[start : start + CHUNK_LENGTH]
        for chain in chains
        for start in range(0, len(chain), CHUNK_LENGTH)
    ]
    likelihood = Likelihood(chunks)
    params = np.zeros(len(likelihood.features) + 4)
    squared_grads = np.full_like(params, 1e-9)
    for learning_rate in np.linspace(1, 0.02, num_steps):
        grad = likelihood.gradient(params) - l2_penalty * params
        squared_grads = 0.95 * squared_grads + grad**2
        params += learning_rate * grad / np.sqrt(squared_grads)
    weights = dict(zip(likelihood.features, params[:-4].tolist()))
    return ChainModel(weights, params[-4:].reshape(2, 2).tolist())


class Likelihood:
    """Log-likelihood of labelled chains. Parameters are the weights, then the four transitions."""

    def __init__(self, chains: Sequence[Chain]) -> None:
        positions = [position for chain in chains for position in chain]
        self.features = sorted(
            {feature for features, _ in positions for feature in features}
        )
        feature_indices = {feature: i for i, feature in enumerate(self.features)}
        self.owners = np.repeat(
            np.arange(len(positions)), [len(features) for features, _ in positions]
        )
        self.columns = np.fromiter(
            (
                feature_indices[name]
                for features, _ in positions
                for name in sorted(features)
            ),
            int,
        )
        self.labels = np.array([label for _, label in positions], int)
        # Group positions by time step, from the second on, to vectorise across all chains.
        time_steps = np.fromiter(
            (t for chain in chains for t in range(len(chain))), int
        )
        self.levels = np.split(
            np.argsort(time_steps), np.cumsum(np.bincount(time_steps))
        )[1:-1]
        self.inner = np.flatnonzero(time_steps)

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts, using the forward-backward algorithm."""
        transitions = params[-4:].reshape(2, 2)
        emissions = np.bincount(self.owners, params[self.columns], len(self.labels))
        # With two labels, each message is a scalar: the log-odds of true.
        forward = emissions.copy()
        backward = emissions.copy()
        for level in self.levels:
            forward[level] += _propagate_log_odds(forward[level - 1], transitions)
        for level in reversed(self.levels):
            backward[level - 1] += _propagate_log_odds(backward[level], transitions.T)

        residuals = (
            self.labels - 0.5 - 0.5 * np.tanh((forward + backward - emissions) / 2)
        )
        feature_grad = np.bincount(
            self.columns, residuals[self.owners], len(self.features)
        )
        pair_scores = params[-4:] + np.outer(forward[self.inner - 1], [0, 0, 1, 1])
        pair_scores += np.outer(backward[self.inner], [0, 1, 0, 1])
        exp_scores = np.exp(pair_scores - pair_scores.max(axis=1, keepdims=True))
        expected = (exp_scores / exp_scores.sum(axis=1, keepdims=True)).sum(axis=0)
        observed = np.bincount(
            2 * self.labels[self.inner - 1] + self.labels[self.inner], minlength=4
        )
        return np.concatenate([feature_grad, observed - expected])


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    to_false, to_true = (
        np.logaddexp(from_false, log_odds + from_true)
        for from_false, from_true in transitions.T
    )
    return to_true - to_false
