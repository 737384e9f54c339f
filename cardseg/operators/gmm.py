"""Deterministic Gaussian mixture on the principal-component plane.

EM is written as one global aggregate per step: responsibilities are column
expressions over the current parameters (literals), and the step sums, per
component, the responsibilities and their first and second moments. Sums combine
map-side, so every step is one scan with O(k) state per task.

Densities are handled in log space (log-sum-exp), so a holder far from every
component still gets the posterior its distances imply instead of a uniform one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.operators import fitting, kmeans

EM_STEPS = 10
RIDGE = 1e-6
LOG_2PI = math.log(2.0 * math.pi)


@dataclass(frozen=True)
class Component:
    weight: float
    mean: tuple[float, float]
    cov: tuple[float, float, float]  # (c11, c12, c22)


@dataclass(frozen=True)
class GaussianMixture:
    components: tuple[Component, ...]

    @property
    def k(self) -> int:
        return len(self.components)

    def log_terms(self, x: Column, y: Column) -> list[Column]:
        """log(weight) + log density of each component at (x, y)."""
        out = []
        for comp in self.components:
            c11, c12, c22 = comp.cov
            det = c11 * c22 - c12 * c12
            if comp.weight <= 0 or det <= 0:
                out.append(F.lit(float("-inf")))
                continue
            dx = x - F.lit(comp.mean[0])
            dy = y - F.lit(comp.mean[1])
            quad = (dx * dx * F.lit(c22) - dx * dy * F.lit(2.0 * c12) + dy * dy * F.lit(c11)) / F.lit(det)
            const = math.log(comp.weight) - LOG_2PI - 0.5 * math.log(det)
            out.append(F.lit(const) - F.lit(0.5) * quad)
        return out

    def posteriors(self, x: Column, y: Column) -> list[Column]:
        """Posterior of each component, normalised in log space."""
        terms = self.log_terms(x, y)
        if len(terms) == 1:
            return [F.lit(1.0)]
        top = F.greatest(*terms)
        total = None
        for t in terms:
            e = F.exp(t - top)
            total = e if total is None else total + e
        lse = top + F.log(total)
        return [F.exp(t - lse) for t in terms]

    def table(self, spark) -> DataFrame:
        rows = [
            (i, c.weight, c.mean[0], c.mean[1], c.cov[0], c.cov[1], c.cov[2]) for i, c in enumerate(self.components)
        ]
        return spark.createDataFrame(
            rows,
            "component INT, weight DOUBLE, mean_pc1 DOUBLE, mean_pc2 DOUBLE, cov11 DOUBLE, cov12 DOUBLE, cov22 DOUBLE",
        )


def log_terms_np(weights, means, covs, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """log(weight) + log density per point and component, as ``GaussianMixture.log_terms`` computes it."""
    out = np.full((len(x), len(weights)), -np.inf)
    for i, (w, m, c) in enumerate(zip(weights, means, covs)):
        c11, c12, c22 = c
        det = c11 * c22 - c12 * c12
        if w <= 0 or det <= 0:
            continue
        dx = x - m[0]
        dy = y - m[1]
        quad = (dx * dx * c22 - dx * dy * (2.0 * c12) + dy * dy * c11) / det
        out[:, i] = (math.log(w) - LOG_2PI - 0.5 * math.log(det)) - 0.5 * quad
    return out



def initial(starts: Sequence[tuple[float, ...]]) -> GaussianMixture:
    k = len(starts)
    return GaussianMixture(tuple(Component(1.0 / k, (s[0], s[1]), (1.0, 0.0, 1.0)) for s in starts))


class EMFit:
    """A fixed number of EM steps advanced by ``fitting.run``; ``where`` restricts it to a subset."""

    def __init__(self, starts: Sequence[tuple[float, ...]], x: str = "pc1", y: str = "pc2",
                 where: Column | None = None, steps: int = EM_STEPS):
        self.current = initial(starts) if starts else GaussianMixture(())
        self.x, self.y = x, y
        self.coords = (x, y)
        self.where = where
        self.left = steps if starts else 0

    def params(self):
        if self.left <= 0:
            return None
        comps = self.current.components
        return (
            np.array([c.weight for c in comps]),
            np.array([c.mean for c in comps]),
            np.array([c.cov for c in comps]),
        )

    @staticmethod
    def kernel(params, values: np.ndarray) -> np.ndarray:
        """Count, then per component: responsibility sum and its moments about the previous mean."""
        x, y = values[:, 0], values[:, 1]
        weights, means, covs = params
        k = len(weights)
        out = np.zeros(1 + 6 * k)
        out[0] = len(x)
        if len(x) == 0:
            return out
        terms = log_terms_np(weights, means, covs, x, y)
        top = terms.max(axis=1, keepdims=True)
        lse = top + np.log(np.exp(terms - top).sum(axis=1, keepdims=True))
        resp = np.exp(terms - lse)
        for i in range(k):
            r = resp[:, i]
            dx = x - means[i, 0]
            dy = y - means[i, 1]
            out[1 + 6 * i: 7 + 6 * i] = (
                r.sum(), (r * dx).sum(), (r * dy).sum(), (r * dx * dx).sum(), (r * dx * dy).sum(), (r * dy * dy).sum()
            )
        return out

    def update(self, sums) -> None:
        self.left -= 1
        if sums is None:
            self.left = 0
            return
        n = sums[0]
        comps = []
        for i, comp in enumerate(self.current.components):
            r, sx, sy, sxx, sxy, syy = (float(v) for v in sums[1 + 6 * i: 7 + 6 * i])
            if not n or r <= 0:
                comps.append(Component(0.0, comp.mean, comp.cov))
                continue
            ux, uy = sx / r, sy / r
            c11 = sxx / r - ux * ux + RIDGE
            c12 = sxy / r - ux * uy
            c22 = syy / r - uy * uy + RIDGE
            comps.append(Component(r / float(n), (comp.mean[0] + ux, comp.mean[1] + uy), (c11, c12, c22)))
        self.current = GaussianMixture(tuple(comps))

    def model(self) -> GaussianMixture:
        return self.current


def fit(
    points: DataFrame,
    k: int = 3,
    seed: int = 0,
    steps: int = EM_STEPS,
    x: str = "pc1",
    y: str = "pc2",
    key: str = KEY,
) -> GaussianMixture:
    """Start at the k-means start points (weights 1/k, identity covariances) and run ``steps`` EM steps."""
    em = EMFit(kmeans.start_points(points, k, seed, (x, y), key), x, y, None, steps)
    fitting.run(points, [em], (x, y))
    return em.model()


def most_probable(post: Sequence[Column]) -> Column:
    """Index of the largest posterior, ties to the lower index."""
    idx, _ = kmeans.nearest([-p for p in post])
    return idx


def assign(points: DataFrame, model: GaussianMixture, x: str = "pc1", y: str = "pc2", key: str = KEY) -> DataFrame:
    """Per point: the most probable component and every posterior p0..p(k-1)."""
    post = model.posteriors(F.col(x), F.col(y))
    named = points.select(key, *[p.alias(f"p{i}") for i, p in enumerate(post)])
    comp = most_probable([F.col(f"p{i}") for i in range(len(post))])
    return named.select(key, comp.cast("int").alias("component"), *[f"p{i}" for i in range(len(post))])
