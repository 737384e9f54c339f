"""Deterministic k-means on the principal-component plane.

Spark's own ``KMeans`` depends on partitioning even with a fixed seed, so the
segment queries use a fully specified Lloyd iteration instead:

* start: the k points whose md5 of ``'<seed>:<key>'`` is smallest, numbered in that
  order (a distributed top-k);
* each round: every point takes the nearest centroid (ties to the lower number) and
  each centroid moves to the mean of its points; an empty centroid stays;
* stop after 20 rounds, or earlier when no centroid moves.

A fitted model is a handful of numbers, and assignment is a column expression over
them, so scoring never joins or broadcasts a table. Fits run through
``fitting.run``: a round of any number of fits (different k, seeds, or subsets of
the points) is one global aggregate of conditional sums that Spark combines
map-side, so each round costs one scan and O(total clusters) state per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.functions.columns import seeded_digest
from cardseg.operators import fitting

MAX_ROUNDS = 20


@dataclass(frozen=True)
class KMeansModel:
    """Centroids in the plane, indexed by cluster number, with the fit's history."""

    centroids: tuple[tuple[float, ...], ...]
    rounds: int = 0
    converged: bool = False
    start: tuple[tuple[float, ...], ...] = field(default=(), compare=False)

    @property
    def k(self) -> int:
        return len(self.centroids)

    def sq_distances(self, coords: Sequence[Column]) -> list[Column]:
        out = []
        for c in self.centroids:
            expr = None
            for x, cx in zip(coords, c):
                d = x - F.lit(cx)
                expr = d * d if expr is None else expr + d * d
            out.append(expr)
        return out

    def assign(self, coords: Sequence[Column]) -> tuple[Column, Column]:
        """(cluster, squared distance) of the nearest centroid; ties go to the lower number."""
        return nearest(self.sq_distances(coords))


def nearest(distances: Sequence[Column]) -> tuple[Column, Column]:
    """Index and value of the smallest of the given distances, first index on ties."""
    if len(distances) == 1:
        return F.lit(0), distances[0]
    best = F.least(*distances)
    idx = F.coalesce(*[F.when(d == best, F.lit(i)) for i, d in enumerate(distances)], F.lit(0))
    return idx, best



def start_points(
    points: DataFrame, k: int, seed: int, coords: Sequence[str], key: str = KEY, where: Column | None = None
) -> list[tuple[float, ...]]:
    """Coordinates of the k points with the smallest seeded digest, in digest order."""
    pts = points if where is None else points.where(where)
    first = pts.select(seeded_digest(seed, key).alias("_digest"), *coords).orderBy("_digest").limit(k).collect()
    return [tuple(float(r[c]) for c in coords) for r in first]


def start_points_by_seed(
    points: DataFrame, k: int, seeds: Sequence[int], coords: Sequence[str], key: str = KEY
) -> dict[int, list[tuple[float, ...]]]:
    """``start_points`` for several seeds, collected in one action (a union of per-seed top-k)."""
    tops = [
        points.select(F.lit(s).alias("_seed"), seeded_digest(s, key).alias("_digest"), *coords)
        .orderBy("_digest")
        .limit(k)
        for s in seeds
    ]
    union = tops[0]
    for t in tops[1:]:
        union = union.unionByName(t)
    out: dict[int, list] = {s: [] for s in seeds}
    for r in sorted(union.collect(), key=lambda r: (r["_seed"], r["_digest"])):
        out[r["_seed"]].append(tuple(float(r[c]) for c in coords))
    return out


class LloydFit:
    """One k-means fit advanced by ``fitting.run``; ``where`` restricts it to a subset of the points."""

    def __init__(self, starts: Sequence[tuple[float, ...]], coords: Sequence[str], where: Column | None = None,
                 max_rounds: int = MAX_ROUNDS):
        self.centroids = [tuple(s) for s in starts]
        self.start = tuple(self.centroids)
        self.coords = list(coords)
        self.where = where
        self.max_rounds = max_rounds
        self.rounds = 0
        self.converged = not self.centroids

    def params(self):
        if self.converged or self.rounds >= self.max_rounds:
            return None
        return np.array(self.centroids, dtype=float)

    @staticmethod
    def kernel(centroids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Per cluster: count, sum of x, sum of y of the points nearest to it (ties to the lower number)."""
        x, y = values[:, 0], values[:, 1]
        k = len(centroids)
        out = np.zeros(3 * k)
        if len(x) == 0:
            return out
        d = (x[:, None] - centroids[:, 0]) ** 2 + (y[:, None] - centroids[:, 1]) ** 2
        nearest_idx = d.argmin(axis=1)
        out[0::3] = np.bincount(nearest_idx, minlength=k)
        out[1::3] = np.bincount(nearest_idx, weights=x, minlength=k)
        out[2::3] = np.bincount(nearest_idx, weights=y, minlength=k)
        return out

    def update(self, sums) -> None:
        self.rounds += 1
        if sums is None:
            self.converged = True
            return
        moved = False
        new = []
        for c, old in enumerate(self.centroids):
            n = sums[3 * c]
            cen = (float(sums[3 * c + 1] / n), float(sums[3 * c + 2] / n)) if n else old
            moved = moved or cen != old
            new.append(cen)
        self.centroids = new
        if not moved:
            self.converged = True

    def model(self) -> KMeansModel:
        return KMeansModel(tuple(self.centroids), self.rounds, self.converged, self.start)


def fit_many(
    points: DataFrame,
    configs: Sequence[tuple[int, int]],
    coords: Sequence[str] = ("pc1", "pc2"),
    key: str = KEY,
    max_rounds: int = MAX_ROUNDS,
) -> dict[tuple[int, int], KMeansModel]:
    """Fit one model per (k, seed), advancing all of them in the same passes."""
    configs = list(dict.fromkeys(configs))
    seeds = sorted({s for _, s in configs})
    starts = start_points_by_seed(points, max(k for k, _ in configs), seeds, coords, key)
    fits = {cfg: LloydFit(starts[cfg[1]][: cfg[0]], coords, None, max_rounds) for cfg in configs}
    fitting.run(points, list(fits.values()), coords)
    return {cfg: f.model() for cfg, f in fits.items()}


def fit(
    points: DataFrame, k: int = 3, seed: int = 0, coords: Sequence[str] = ("pc1", "pc2"), key: str = KEY
) -> KMeansModel:
    return fit_many(points, [(k, seed)], coords, key)[(k, seed)]


def assign(points: DataFrame, model: KMeansModel, coords: Sequence[str] = ("pc1", "pc2"), key: str = KEY) -> DataFrame:
    """Each point's nearest centroid and its squared distance."""
    cluster, dist = model.assign([F.col(c) for c in coords])
    return points.select(key, cluster.cast("int").alias("cluster"), dist.alias("sq_distance"))


def centroid_table(spark, model: KMeansModel, sizes: Sequence[int]) -> DataFrame:
    rows = [(i, float(c[0]), float(c[1]), int(sizes[i])) for i, c in enumerate(model.centroids)]
    return spark.createDataFrame(rows, "cluster INT, pc1 DOUBLE, pc2 DOUBLE, size BIGINT")



def cost(points: DataFrame, model: KMeansModel, coords: Sequence[str] = ("pc1", "pc2")) -> DataFrame:
    """Point count and the sum of squared distances to the nearest centroid."""
    _, dist = model.assign([F.col(c) for c in coords])
    return points.agg(
        F.lit(model.k).alias("k"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(dist), F.lit(0.0)).alias("cost"),
    )


def renumbering(means: dict[int, float | None], k: int) -> list[int]:
    """New number of each cluster: ascending mean (ties by old number), empty clusters last."""

    def order(c: int):
        m = means.get(c)
        if m is None:
            return (2, 0.0, c)
        if m != m:
            return (1, 0.0, c)
        return (0, m, c)

    ranked = sorted(range(k), key=order)
    new = [0] * k
    for pos, c in enumerate(ranked):
        new[c] = pos
    return new


def relabel(cluster: Column, mapping: Sequence[int]) -> Column:
    """Map old cluster numbers to new ones with a literal lookup."""
    return F.element_at(F.array(*[F.lit(int(m)) for m in mapping]), cluster + 1)
