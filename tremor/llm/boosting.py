"""Gradient-boosted trees, learned from tables of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DEPTH = 3
_INNER = 2**_DEPTH - 1
_FEW = 20_000  # different rows, up to which adding up takes less time than starting a job


def matrix(features: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as the rows of a matrix."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BoostedTrees:
    """Binary classifier: full trees of depth three, logistic loss, Newton leaves."""

    def __init__(self, rounds: int = 60, rate: float = 0.2, ridge: float = 1.0, cuts: int = 24):
        self.rounds, self.rate, self.ridge, self.cuts = rounds, rate, ridge, cuts
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, examples: DataFrame) -> "BoostedTrees":
        """Learn from all `examples`: `features` (array of double), `label` (0 or 1) and `n`,
        how often such a row occurs.  They are read once for every level of every tree,
        and of each task only its sums by node, feature and cut are returned; few
        different rows are read where this runs."""
        n, width = F.col("n"), F.max(F.size("features"))
        share, width = examples.agg(F.sum(F.col("label") * n) / F.sum(n), width).first()
        share = np.clip(share, 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        places = F.array(*[F.lit(i / self.cuts) for i in range(self.cuts)])
        found = examples.agg(*[F.percentile(F.get("features", F.lit(i)), places, n) for i in range(width)]).first()
        cuts = [np.unique(points) for points in found]
        examples = examples.select("features", "label", "n")
        held = examples.toArrow().to_batches() if examples.count() <= _FEW else None
        for _ in range(self.rounds):
            self.trees.append(self._grow(examples if held is None else held, cuts))
        return self

    def _grow(self, examples: DataFrame | list[pa.RecordBatch], cuts: list[np.ndarray]):
        feature, cut, value = np.zeros(_INNER, np.int64), np.full(_INNER, np.inf), np.zeros(2**_DEPTH)
        for depth in range(_DEPTH):
            first = 2**depth - 1
            for i, own in enumerate(self._slopes(examples, (feature, cut, value), depth, cuts), first):
                total = own[:, 0].sum(1)  # the same for every feature
                left, best = total, 1e-6
                for f, points in enumerate(cuts):
                    g, c = own[:, f, : len(points)].cumsum(1)
                    gain = g**2 / (c + self.ridge) + (total[0] - g) ** 2 / (total[1] - c + self.ridge)
                    gain -= total[0] ** 2 / (total[1] + self.ridge)
                    at = gain.argmax()
                    if gain[at] > best:
                        best, feature[i], cut[i], left = gain[at], f, points[at], np.array([g[at], c[at]])
                if depth == _DEPTH - 1:
                    for leaf, (g, c) in enumerate((left, total - left), 2 * (i - first)):
                        value[leaf] = self.rate * g / (c + self.ridge)
        return feature, cut, value

    def _slopes(self, examples: DataFrame | list[pa.RecordBatch], tree, depth: int, cuts: list[np.ndarray]) -> np.ndarray:
        """Gradient and curvature of the loss, summed by node of a level, feature and slot between cuts."""
        shape = (2, 2**depth, len(cuts), self.cuts + 1)

        def add_up(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(shape)
            for batch in batches:
                x, label, n = matrix(batch.column(0)), batch.column(1).to_numpy(), batch.column(2).to_numpy()
                p, node = self.probability(x), self._nodes(tree, x, depth) - (2**depth - 1)
                for f, points in enumerate(cuts):
                    slot = node * shape[3] + np.searchsorted(points, x[:, f])
                    for k, slope in enumerate(((label - p) * n, p * (1 - p) * n)):
                        sums[k, :, f] += np.bincount(slot, slope, shape[1] * shape[3]).reshape(shape[1], -1)
            return sums

        def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array([add_up(batches).ravel()], pa.list_(pa.float64()))], ["sums"])

        if isinstance(examples, list):
            return add_up(examples).swapaxes(0, 1)
        parts = examples.mapInArrow(of_task, "sums array<double>").collect()
        return np.sum([part.sums for part in parts], axis=0).reshape(shape).swapaxes(0, 1)

    @staticmethod
    def _nodes(tree, features: np.ndarray, depth: int) -> np.ndarray:
        feature, cut, _ = tree
        node, rows = np.zeros(len(features), np.int64), np.arange(len(features))
        for _ in range(depth):
            node = 2 * node + 1 + (features[rows, feature[node]] > cut[node])
        return node

    def _leaves(self, tree, features: np.ndarray) -> np.ndarray:
        return tree[2][self._nodes(tree, features, _DEPTH) - _INNER]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.start + sum((self._leaves(t, features) for t in self.trees), np.zeros(len(features))))
