"""Small gradient-boosted trees for yes/no targets, fitted with numpy on a bounded sample or on counted rows.

A tree is complete: node ``n`` sends a row left to ``2n + 1`` when its feature
is at most the threshold, else right to ``2n + 2``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_CUTS = 32


class Tree(NamedTuple):
    """Features and thresholds of the inner nodes, and values of the leaves, in level order."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray


def leaf_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf that each row falls into."""
    node = np.zeros(len(x), np.int64)
    while len(node) and node[0] < len(tree.features):
        node = 2 * node + 1 + (x[np.arange(len(x)), tree.features[node]] > tree.thresholds[node])
    return node - len(tree.features)


def score(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Probability of a yes for each row."""
    total = sum((tree.values[leaf_of(tree, x)] for tree in trees), np.zeros(len(x)))
    return 1 / (1 + np.exp(-total))


def _best_split(x: np.ndarray, slope: np.ndarray, weight: np.ndarray, ridge: float, every_value: bool) -> tuple[int, float]:
    best, feature, threshold = 1e-9, 0, np.inf
    for at in range(x.shape[1]):
        cuts = np.unique(x[:, at] if every_value else np.quantile(x[:, at], np.linspace(0, 1, MAX_CUTS), method="lower"))[:-1]
        if not len(cuts):
            continue
        bins = np.searchsorted(cuts, x[:, at], side="left")
        s = np.bincount(bins, slope, len(cuts) + 1).cumsum()
        w = np.bincount(bins, weight, len(cuts) + 1).cumsum()
        gain = s[:-1] ** 2 / (w[:-1] + ridge) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + ridge) - s[-1] ** 2 / (w[-1] + ridge)
        if gain.max() > best:
            best, feature, threshold = gain.max(), at, cuts[gain.argmax()]
    return feature, threshold


def fit_trees(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray | None = None, trees: int = 20, depth: int = 3, rate: float = 0.3, ridge: float = 1.0
) -> list[Tree]:
    """Boosts the log-likelihood of ``y`` (0 or 1) tree by tree with Newton steps.

    With ``counts``, each row stands for so many equal ones, and every value of
    a feature may become a threshold; features then need few values.
    """
    each = 1 if counts is None else counts
    fitted, total = [], np.zeros(len(x))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = each * (y - chance), each * chance * (1 - chance)
        features, thresholds = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        node = np.zeros(len(x), np.int64)
        for at in range(len(features)):
            here = node == at
            if here.sum() > 1:
                features[at], thresholds[at] = _best_split(x[here], slope[here], weight[here], ridge, counts is not None)
            node[here] = 2 * at + 1 + (x[here, features[at]] > thresholds[at])
        leaf = node - len(features)
        step = np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + ridge)
        fitted.append(Tree(features, thresholds, rate * step))
        total += fitted[-1].values[leaf]
    return fitted
