"""Feature preparation: the ordered feature vector, unit-variance scaling and PCA.

The scaler and the principal components are fitted from one global aggregate:
means, the sample covariance of every feature pair (Spark's single-pass, numerically
stable ``covar_samp``) and the row count. Each task keeps O(d^2) partial state, so
the fit is one pass with no shuffle of rows however large the extract is. Only the
17x17 covariance reaches the driver, where its eigenvectors are taken.

Scaling divides by the sample standard deviation without centring, and projection
is a dot product with the scaled values, also without centring. Both are plain
column arithmetic with literal coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardseg import FEATURES, KEY


def assemble_features(complete: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per holder and feature position, value as a double (zeros included)."""
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
            for i, f in enumerate(features)
        ]
    )
    return complete.select(key, F.inline(entries))


@dataclass(frozen=True)
class FeatureMoments:
    """Row count, means, sample deviations and covariance of the features.

    A constant feature has deviation and covariances 0; below two rows, deviations are
    null and covariances 0.
    """

    features: tuple[str, ...]
    n: int
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]
    cov: tuple[tuple[float, ...], ...]


class _CentredProducts:
    """One pass summing (x - mean)(x - mean)^T over the rows, for ``fitting.run``."""

    where = None

    def __init__(self, means: np.ndarray):
        self.means = means
        self.result = None
        self.done = False

    def params(self):
        return None if self.done else self.means

    @staticmethod
    def kernel(means: np.ndarray, values: np.ndarray) -> np.ndarray:
        centred = values - means
        return (centred.T @ centred).ravel()

    def update(self, sums) -> None:
        self.done = True
        self.result = sums


def feature_moments(complete: DataFrame, features: Sequence[str] = FEATURES) -> FeatureMoments:
    """Count, means and sample covariance of the features, in two passes.

    The first pass is a JVM aggregate of the count, means and deviations. The second sums the
    outer products of the centred rows in each Arrow batch (``fitting.run``), so the
    covariance never suffers the cancellation of raw second moments, and each task
    returns only d*d numbers.
    """
    from cardseg.operators import fitting

    d = len(features)
    first = scaler_stats(complete, features).collect()  # one row per feature
    n = int(first[0]["n"])
    means, stds = [r["mean"] for r in first], [r["std"] for r in first]
    cov = [[0.0] * d for _ in range(d)]
    if n >= 2:
        products = _CentredProducts(np.array(means, dtype=float))
        fitting.run(complete, [products], features)
        total = products.result if products.result is not None else np.zeros(d * d)
        matrix = np.asarray(total).reshape(d, d) / (n - 1)
        # The mean of equal fractions is rounded, so a constant leaves a tiny product; it has none.
        cov = [[float(matrix[i, j]) if stds[i] and stds[j] else 0.0 for j in range(d)] for i in range(d)]
    return FeatureMoments(tuple(features), n, tuple(means), tuple(stds), tuple(tuple(r) for r in cov))


@dataclass(frozen=True)
class Scaler:
    """Per-feature standard deviations; scaled = value / std, 0 where std is 0 or null."""

    features: tuple[str, ...]
    n: int
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    @classmethod
    def fit(cls, complete: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """The scaler alone, in one pass."""
        rows = scaler_stats(complete, features).collect()  # one row per feature
        return cls(tuple(features), int(rows[0]["n"]), tuple(r["mean"] for r in rows), tuple(r["std"] for r in rows))

    @classmethod
    def from_moments(cls, m: FeatureMoments) -> "Scaler":
        return cls(m.features, m.n, m.means, m.stds)

    def factor(self, i: int) -> float:
        s = self.stds[i]
        return 0.0 if s is None or s == 0 else 1.0 / s

    def scaled(self, i: int) -> Column:
        s = self.stds[i]
        if s is None or s == 0:
            return F.lit(0.0)
        return F.col(self.features[i]).cast("double") / F.lit(s)

    def stats(self, spark) -> DataFrame:
        rows = [(i, f, self.n, self.means[i], self.stds[i]) for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "position INT, feature STRING, n BIGINT, mean DOUBLE, std DOUBLE")


def scaler_stats(complete: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: position, n, mean and sample standard deviation (null below two rows)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
            )
            for i, f in enumerate(features)
        ]
    )
    return complete.agg(*aggs).select("n", F.inline(entries)).select("position", "feature", "n", "mean", "std")


def scale_features(complete: DataFrame, scaler: Scaler, key: str = KEY) -> DataFrame:
    """One row per holder and position with the scaled value."""
    entries = F.array(
        *[F.struct(F.lit(i).alias("position"), scaler.scaled(i).alias("scaled")) for i in range(len(scaler.features))]
    )
    return complete.select(key, F.inline(entries))


@dataclass(frozen=True)
class Components:
    """Principal components of the scaled features: loadings per component, eigenvalues, trace."""

    features: tuple[str, ...]
    loadings: tuple[tuple[float, ...], ...]
    eigenvalues: tuple[float, ...]
    trace: float

    @classmethod
    def from_moments(cls, m: FeatureMoments, scaler: Scaler, k: int = 2) -> "Components":
        d = len(m.features)
        cov = np.array(m.cov, dtype=float)
        f = np.array([scaler.factor(i) for i in range(d)])
        scaled = cov * np.outer(f, f)
        if not np.all(np.isfinite(scaled)):
            raise ValueError("feature covariance is not finite; check the input for infinite values")
        values, vectors = np.linalg.eigh(scaled)
        order = np.argsort(-values, kind="stable")[:k]
        loadings = []
        for idx in order:
            v = vectors[:, idx]
            mags = np.abs(v)
            lead = int(np.flatnonzero(mags == mags.max())[0])
            if v[lead] < 0:
                v = -v
            loadings.append(tuple(float(x) for x in v))
        return cls(
            features=m.features,
            loadings=tuple(loadings),
            eigenvalues=tuple(float(values[i]) for i in order),
            trace=float(np.trace(scaled)),
        )

    def weights(self, scaler: Scaler) -> list[list[float]]:
        """Coefficients on the raw features: loading / std (0 where std is 0)."""
        return [[load[i] * scaler.factor(i) for i in range(len(self.features))] for load in self.loadings]

    def projection(self, scaler: Scaler) -> list[Column]:
        """pc1, pc2, ... as column expressions over the raw feature columns."""
        out = []
        for w in self.weights(scaler):
            terms = [F.col(f).cast("double") * F.lit(c) for f, c in zip(self.features, w) if c != 0.0]
            expr = terms[0] if terms else F.lit(0.0)
            for t in terms[1:]:
                expr = expr + t
            out.append(expr)
        return out

    def table(self, spark) -> DataFrame:
        rows = []
        for c, (load, ev) in enumerate(zip(self.loadings, self.eigenvalues), start=1):
            share = ev / self.trace if self.trace else None
            rows += [(c, i, load[i], ev, share) for i in range(len(self.features))]
        return spark.createDataFrame(
            rows, "component INT, position INT, loading DOUBLE, eigenvalue DOUBLE, explained_variance DOUBLE"
        )


def feature_correlation(complete: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Sample Pearson correlation of every ordered feature pair (d*d rows), null for a constant feature."""
    moments = feature_moments(complete, features)

    def correlation(i: int, j: int) -> float | None:
        a, b = moments.stds[i], moments.stds[j]
        if not a or not b or not np.isfinite(moments.cov[i][j]):
            return None
        return 1.0 if i == j else moments.cov[i][j] / (a * b)

    places = range(len(features))
    rows = [(i, j, correlation(i, j)) for i in places for j in places]
    return complete.sparkSession.createDataFrame(rows, "i INT, j INT, corr DOUBLE")
