"""Scores of boosted trees after every round, for many trees at once.

MLlib scores an ensemble as a whole. To find the best number of trees for an imputation, they are read into flat
arrays once and all of them are walked together for a batch of rows.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

_NODE = re.compile(r"^ *(?:(If) \(feature (\d+) <= (\S+)\)|(Else)|Predict: (\S+))", re.MULTILINE)


class Trees(NamedTuple):
    """Nodes of all trees; a leaf leads to itself. ``roots`` has one node per tree, ``depth`` is the largest."""

    features: np.ndarray
    thresholds: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    values: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    depth: int

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf at which each row of predictors arrives in every tree."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        own = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[own, self.features[at]] <= self.thresholds[at], self.lower[at], self.upper[at])
        return at

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Weighted sum of the first 1, 2, ... trees for each row of predictors."""
        return np.cumsum(self.values[self.leaves(rows)] * self.weights, axis=1)


def read_trees(model, rounds: int | None = None) -> Trees:
    """The trees of a fitted MLlib ensemble on numeric predictors, or the first ``rounds`` of them."""
    kept = model.trees[:rounds]
    features, thresholds, lower, upper, values, roots = [], [], [], [], [], []
    for tree in kept:
        roots.append(len(features))
        waiting: list[int] = []  # split nodes whose upper branch comes next
        parent = None
        for split, feature, threshold, other, value in _NODE.findall(tree.toDebugString):
            if other:
                parent = (waiting.pop(), upper)
                continue
            node = len(features)
            if parent:
                parent[1][parent[0]] = node
            features.append(int(feature or 0))
            thresholds.append(float(threshold or 0))
            lower.append(node)
            upper.append(node)
            values.append(float(value or 0))
            parent = (node, lower) if split else None
            if split:
                waiting.append(node)
    return Trees(*map(np.array, (features, thresholds, lower, upper, values, roots)), np.array(model.treeWeights[:rounds]),
                 max((tree.depth for tree in kept), default=0))
