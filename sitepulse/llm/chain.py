"""A linear-chain conditional random field over many short token sequences at once.

A token has any number of features, each a row of a weight table of fixed size. All
sequences of a batch step through the chain together, so NumPy does the work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Weights of feature and label, and of each pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, owner: np.ndarray, labels: np.ndarray, length: np.ndarray, n_features: int, n_labels: int,
        steps: int = 60, rate: float = 0.3, decay: float = 1e-3,
    ) -> Chain:
        """Maximise the likelihood of `labels` with Adam.

        features and owner: feature rows and the token each belongs to. labels: of all
        tokens, sequence by sequence. length: tokens of each sequence.
        """
        n = len(labels)
        truth = np.eye(n_labels)[labels]
        first = np.cumsum(length) - length
        inner = np.ones(n, bool)
        inner[first[length > 0]] = False
        pairs = np.zeros((n_labels, n_labels))
        np.add.at(pairs, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
        used = np.unique(features)
        model = cls(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
        state = [np.zeros_like(x) for x in (model.weights[used], model.weights[used], model.moves, model.moves)]
        for step in range(1, steps + 1):
            score = model.emissions(features, owner, n)
            marginal, expected = model.marginals(score, length, with_pairs=True)
            error = truth - marginal
            slope = np.column_stack(
                [np.bincount(features, error[owner, k], n_features)[used] for k in range(n_labels)]
            )
            for x, g, i in ((model.weights, slope, 0), (model.moves, pairs - expected, 2)):
                at = used if i == 0 else slice(None)
                g = g / n - decay * x[at] / max(len(used), 1)
                state[i] = 0.9 * state[i] + 0.1 * g
                state[i + 1] = 0.99 * state[i + 1] + 0.01 * g * g
                x[at] += rate * (state[i] / (1 - 0.9**step)) / (np.sqrt(state[i + 1] / (1 - 0.99**step)) + 1e-8)
        return cls(model.weights.astype(np.float32), model.moves)

    def emissions(self, features: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Summed weights of each token's features, by label."""
        return np.column_stack([np.bincount(owner, w[features], n) for w in self.weights.T])

    def marginals(self, score: np.ndarray, length: np.ndarray, with_pairs: bool = False):
        """Probability of each label of each token, by the forward and backward pass over its sequence."""
        alive, at = _steps(length)
        move = np.exp(self.moves)
        score = np.exp(score - score.max(1, keepdims=True)) if len(score) else score
        ahead, scale, back = np.empty_like(score), np.ones(len(score)), np.ones_like(score)
        for t, n in enumerate(alive):
            here = at[:n] + t
            p = score[here] * (ahead[here - 1] @ move if t else 1.0)
            scale[here] = p.sum(1)
            ahead[here] = p / scale[here, None]
        expected = np.zeros_like(move)
        for t in range(len(alive) - 1, 0, -1):
            here = at[: alive[t]] + t
            after = score[here] * back[here] / scale[here, None]
            back[here - 1] = after @ move.T
            if with_pairs:
                expected += (ahead[here - 1].T @ after) * move
        both = ahead * back
        both /= both.sum(1, keepdims=True) if len(both) else 1
        return (both, expected) if with_pairs else both

    def best(self, score: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Labels of the most likely path of each sequence (Viterbi)."""
        alive, at = _steps(length)
        total, source = score.copy(), np.zeros(score.shape, np.int8)
        for t, n in enumerate(alive[1:], 1):
            here = at[:n] + t
            ways = total[here - 1][:, :, None] + self.moves
            source[here] = ways.argmax(1)
            total[here] += ways.max(1)
        out = np.zeros(len(score), np.int8)
        for t in range(len(alive) - 1, -1, -1):
            here = at[: alive[t]] + t
            ends = at[(alive[t + 1] if t + 1 < len(alive) else 0) : alive[t]] + t
            out[ends] = total[ends].argmax(1)
            if t:
                out[here - 1] = source[here, out[here]]
        return out


def _steps(length: np.ndarray) -> tuple[list[int], np.ndarray]:
    """How many sequences have a token at each step, and where each begins, from the longest to the shortest."""
    order = np.argsort(-length, kind="stable")
    first = (np.cumsum(length) - length)[order]
    longest = int(length.max()) if len(length) else 0
    alive = np.searchsorted(-length[order], -np.arange(longest), "left")
    return alive.tolist(), first
