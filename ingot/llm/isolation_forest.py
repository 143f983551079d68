"""An isolation forest in numpy: random splits cut unusual rows off after few steps.

Each tree splits a small random sample at random values of random columns until
rows stand alone.  A row's score follows from the mean number of splits on its
way down: near 1 for a row cut off at once, 0.5 or less for an ordinary one.
Fitting needs a bounded sample; scoring takes batches of any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def usual_path(n: np.ndarray | int) -> np.ndarray:
    """Mean number of splits that set one of ``n`` random rows apart."""
    n = np.asarray(n, float)
    more = np.maximum(n, 2)
    return np.where(n < 2, 0.0, 2 * (np.log(np.maximum(more - 1, 1)) + np.euler_gamma) - 2 * (more - 1) / more)


@dataclass
class Forest:
    """Trees as arrays ``[tree, node]``; the children of node i are 2 i + 1 and 2 i + 2."""

    column: np.ndarray  # -1 at a leaf
    value: np.ndarray
    path: np.ndarray  # at a leaf: splits so far, and those its rows would still take
    sample_rows: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1."""
        each = np.arange(len(rows))
        total = np.zeros(len(rows))
        for column, value, path in zip(self.column, self.value, self.path):
            node = np.zeros(len(rows), np.int64)
            while True:
                split = column[node]
                inner = split >= 0
                if not inner.any():
                    break
                right = rows[each, split] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / usual_path(self.sample_rows))


def fit(rows: np.ndarray, trees: int = 100, sample_rows: int = 256, seed: int = 0) -> Forest:
    """A forest over ``rows``, each tree grown on ``sample_rows`` of them."""
    rng = np.random.default_rng(seed)
    size = min(sample_rows, len(rows))
    depth = int(np.ceil(np.log2(max(size, 2))))
    nodes = 2 ** (depth + 1) - 1
    column = np.full((trees, nodes), -1)
    value, path = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        waiting = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
        while waiting:
            node, level, own = waiting.pop()
            low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(0), np.zeros(0))
            open_columns = np.flatnonzero(high > low)
            if level == depth or not len(open_columns):
                path[tree, node] = level + usual_path(len(own))
                continue
            split = rng.choice(open_columns)
            at = rng.uniform(low[split], high[split])
            at = at if at > low[split] else high[split]
            column[tree, node], value[tree, node] = split, at
            above = own[:, split] >= at
            waiting += [(2 * node + 1, level + 1, own[~above]), (2 * node + 2, level + 1, own[above])]
    return Forest(column, value, path, size)
