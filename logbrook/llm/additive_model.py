"""A generalised additive model with pairwise interactions, for two classes.

The score is the sum of one looked-up number per feature and per chosen pair
of features.  Boosting visits the features in turn, again and again: each
visit fits a shallow tree to what is still unexplained and adds its steps to
that feature's table.  Pairs are ranked by how much one cut through both
features would still explain, and the best are boosted the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

PENALTY = 1.0  # keeps sparse bins near zero


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]  # between the bins of each feature
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="right")
                         for edges, column in zip(self.edges, features.T)]) if len(self.edges) else \
            np.empty((0, len(features)), int)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + PENALTY)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Steps of a tree over one feature's bins, from the gradient and curvature in each bin."""
    cuts = [0, len(g)]
    g_sum, h_sum = np.concatenate([[0], np.cumsum(g)]), np.concatenate([[0], np.cumsum(h)])
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for low, high in zip(cuts, cuts[1:]):
            if high - low > 1:
                at = np.arange(low + 1, high)
                gain = (_gain(g_sum[at] - g_sum[low], h_sum[at] - h_sum[low])
                        + _gain(g_sum[high] - g_sum[at], h_sum[high] - h_sum[at])
                        - _gain(g_sum[high] - g_sum[low], h_sum[high] - h_sum[low]))
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), int(at[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    steps = np.empty(len(g))
    for low, high in zip(cuts, cuts[1:]):
        steps[low:high] = (g_sum[high] - g_sum[low]) / (h_sum[high] - h_sum[low] + PENALTY)
    return steps


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut through both features of a pair: its gain and the four steps, as a table."""
    g_sum, h_sum = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    quarters = [(s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1],
                 s[-1, -1] - s[-1:, :-1] - s[:-1, -1:] + s[:-1, :-1]) for s in (g_sum, h_sum)]
    gain = sum(_gain(a, b) for a, b in zip(*quarters))
    row, column = np.unravel_index(int(gain.argmax()), gain.shape)
    (a, b, c, d), (ha, hb, hc, hd) = ([x[min(row, x.shape[0] - 1), min(column, x.shape[1] - 1)] for x in q]
                                      for q in quarters)
    table = np.empty(g.shape)
    table[:row, :column], table[row:, :column] = a / (ha + PENALTY), b / (hb + PENALTY)
    table[:row, column:], table[row:, column:] = c / (hc + PENALTY), d / (hd + PENALTY)
    return float(gain[row, column]), table


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 48, rounds: int = 150, rate: float = 0.1,
        leaves: int = 3, pairs: int = 8, pair_rounds: int = 50) -> AdditiveModel:
    """Learn from rows of features and labels 0 or 1.

    With one class only, or no rows, every score is the smoothed share of
    class 1 (one half for no rows).
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), [])
    if len(np.unique(labels)) < 2:
        return model
    levels = np.linspace(0, 1, bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, levels)) for column in features.T]
    sizes = [len(edges) + 1 for edges in model.edges]
    model.tables = [np.zeros(size) for size in sizes]
    own = model.bins(features)
    total = np.full(len(labels), model.intercept)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, size in enumerate(sizes):
            g, h = unexplained()
            step = rate * _tree(np.bincount(own[k], g, size), np.bincount(own[k], h, size), leaves)
            model.tables[k] += step
            total += step[own[k]]

    def table_of(a: int, b: int, g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
        cell, shape = own[a] * sizes[b] + own[b], (sizes[a], sizes[b])
        return _cross(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (g, h)))

    g, h = unexplained()
    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda ab: -table_of(*ab, g, h)[0])[:pairs]
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in ranked}
    for _ in range(pair_rounds):
        for a, b in ranked:
            step = rate * table_of(a, b, *unexplained())[1]
            model.pairs[a, b] += step
            total += step[own[a], own[b]]
    return model
