"""Silhouette under squared Euclidean distance, without pairwise distances.

With squared distances the mean distance from a point x to cluster B's points is
``|x - mean_B|^2 + W_B / N_B``, where ``W_B`` is B's within-cluster sum of squares.
So the exact silhouette needs only per-cluster counts, sums and sums of squared
norms (one pass) and then one more pass that scores every point against those k
summaries: O(n k) work, no join, no pairwise product.

For a point in cluster A of size N: a = mean distance to the other points of A
(``D_A * N / (N - 1)``), b = least mean distance to another non-empty cluster,
s = (b - a) / max(a, b); a point alone in its cluster scores 0.

Both passes run through ``fitting.run``, so any number of labellings (a whole k
sweep) share each scan, and each task returns O(k) partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardseg.operators import fitting


@dataclass(frozen=True)
class ClusterSummary:
    n: int
    mean: tuple[float, float]
    within: float  # sum of squared distances to the cluster mean
    cost: float  # sum of squared distances to the centroid


def nearest_np(centroids: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid (first on ties) and the squared distance to it."""
    d = (x[:, None] - centroids[:, 0]) ** 2 + (y[:, None] - centroids[:, 1]) ** 2
    idx = d.argmin(axis=1)
    return idx, d[np.arange(len(x)), idx]


class _OnePass:
    where = None

    def __init__(self, payload):
        self.payload = payload
        self.result: np.ndarray | None = None
        self.done = False

    def params(self):
        return None if self.done else self.payload

    def update(self, sums) -> None:
        self.done = True
        self.result = sums


class StatsPass(_OnePass):
    """Per cluster of a centroid set: count, sums of x and y, sum of squared norms, cost."""

    def __init__(self, centroids):
        super().__init__(np.array(centroids, dtype=float).reshape(-1, 2))

    @staticmethod
    def kernel(centroids, values):
        x, y = values[:, 0], values[:, 1]
        k = len(centroids)
        out = np.zeros(5 * k)
        if len(x) == 0:
            return out
        idx, dist = nearest_np(centroids, x, y)
        out[0::5] = np.bincount(idx, minlength=k)
        out[1::5] = np.bincount(idx, weights=x, minlength=k)
        out[2::5] = np.bincount(idx, weights=y, minlength=k)
        out[3::5] = np.bincount(idx, weights=x * x + y * y, minlength=k)
        out[4::5] = np.bincount(idx, weights=dist, minlength=k)
        return out

    def summaries(self) -> list[ClusterSummary]:
        k = len(self.payload)
        v = self.result if self.result is not None else np.zeros(5 * k)
        out = []
        for c in range(k):
            n = int(round(v[5 * c]))
            if n == 0:
                out.append(ClusterSummary(0, (0.0, 0.0), 0.0, 0.0))
                continue
            mean = (float(v[5 * c + 1] / n), float(v[5 * c + 2] / n))
            within = float(v[5 * c + 3]) - n * (mean[0] ** 2 + mean[1] ** 2)
            out.append(ClusterSummary(n, mean, max(within, 0.0), float(v[5 * c + 4])))
        return out


class ScorePass(_OnePass):
    """Per cluster: point count and the sum of the points' silhouettes."""

    @staticmethod
    def kernel(payload, values):
        x, y = values[:, 0], values[:, 1]
        centroids, ns, means, spread = payload
        k = len(centroids)
        out = np.zeros(2 * k)
        if len(x) == 0:
            return out
        idx, _ = nearest_np(centroids, x, y)
        live = ns > 0
        mean_d = (x[:, None] - means[:, 0]) ** 2 + (y[:, None] - means[:, 1]) ** 2 + spread
        mean_d[:, ~live] = np.inf
        rows = np.arange(len(x))
        own_n = ns[idx]
        own = mean_d[rows, idx]
        a = np.where(own_n > 1, own * own_n / np.maximum(own_n - 1, 1), 0.0)
        others = mean_d.copy()
        others[rows, idx] = np.inf
        b = others.min(axis=1)
        top = np.maximum(a, b)
        with np.errstate(invalid="ignore", divide="ignore"):
            s = np.where(top > 0, (b - a) / np.where(top > 0, top, 1.0), 0.0)
        s = np.where(own_n == 1, 0.0, s)
        out[0::2] = np.bincount(idx, minlength=k)
        out[1::2] = np.bincount(idx, weights=s, minlength=k)
        return out


@dataclass(frozen=True)
class Scored:
    """Cluster summaries and silhouette sums of one labelling."""

    clusters: list[ClusterSummary]
    counts: list[int]
    silhouette_sums: list[float] | None  # None when fewer than two clusters have points

    @property
    def n(self) -> int:
        return sum(self.counts)

    @property
    def cost(self) -> float:
        return float(sum(c.cost for c in self.clusters))

    @property
    def mean(self) -> float | None:
        if self.silhouette_sums is None or self.n == 0:
            return None
        return float(sum(self.silhouette_sums) / self.n)


def score(points: DataFrame, centroid_sets: dict, coords: Sequence[str] = ("pc1", "pc2")) -> dict:
    """Silhouette (and cost) of nearest-centroid labellings: two passes for all of them."""
    names = list(centroid_sets)
    stats = {n: StatsPass(centroid_sets[n]) for n in names}
    fitting.run(points, [stats[n] for n in names], coords)
    summaries = {n: stats[n].summaries() for n in names}
    scorers = {}
    for n in names:
        cl = summaries[n]
        if sum(1 for c in cl if c.n > 0) >= 2:
            ns = np.array([c.n for c in cl], dtype=float)
            means = np.array([c.mean for c in cl], dtype=float)
            spread = np.array([c.within / c.n if c.n else 0.0 for c in cl], dtype=float)
            scorers[n] = ScorePass((stats[n].payload, ns, means, spread))
    if scorers:
        fitting.run(points, list(scorers.values()), coords)
    out = {}
    for n in names:
        cl = summaries[n]
        sums = None
        if n in scorers:
            v = scorers[n].result if scorers[n].result is not None else np.zeros(2 * len(cl))
            sums = [float(v[2 * c + 1]) for c in range(len(cl))]
        out[n] = Scored(cl, [c.n for c in cl], sums)
    return out
