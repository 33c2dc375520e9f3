"""Gradient-boosted trees for a yes-or-no answer, fitted on weighted rows and small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Each tree asks ``depth`` questions in turn, the same on both sides, so its leaves are numbered by the answers."""

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _leaves(self, x: np.ndarray, columns: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return ((x[:, columns] > cuts) << np.arange(len(columns))).sum(axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray, cuts: list[list[float]]) -> BoostedTrees:
        """Newton steps on the log loss; each question is the one that gains most over all leaves so far.

        A row counts ``weights`` times. ``cuts`` has the values of each column that a question may compare with.
        """
        share = min(max(np.average(y, weights=weights), 1e-3), 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        scores = np.full(len(y), self.start)
        questions = [(c, v) for c, values in enumerate(cuts) for v in values]
        answers = np.array([x[:, c] > v for c, v in questions])
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-scores))
            slope, curve = weights * (y - p), weights * p * (1 - p)
            leaf, asked = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                gains = np.zeros(len(questions))
                for k in range(1 << level):
                    here = leaf == k
                    g, h = answers[:, here] @ slope[here], answers[:, here] @ curve[here]
                    rest_g, rest_h = slope[here].sum() - g, curve[here].sum() - h
                    gains += g**2 / (h + 1) + rest_g**2 / (rest_h + 1)
                asked.append(int(gains.argmax()))
                leaf += answers[asked[-1]].astype(np.int64) << level
            values = np.bincount(leaf, slope, 1 << self.depth) / (np.bincount(leaf, curve, 1 << self.depth) + 1)
            columns, limits = np.array([questions[i][0] for i in asked]), np.array([questions[i][1] for i in asked])
            self.trees.append((columns, limits, self.rate * values))
            scores += self.rate * values[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of yes."""
        scores = np.full(len(x), self.start)
        for columns, cuts, values in self.trees:
            scores += values[self._leaves(x, columns, cuts)]
        return 1 / (1 + np.exp(-scores))
