"""A saved segment model and scoring with it.

The model is the scaler's standard deviations, the two component loadings and the
segment centroids (stored in segment order). Saved as a one-row table, it is a few
dozen numbers; scoring is a projection with literal coefficients followed by the
nearest centroid, so new deliveries are scored without refitting and without a
join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.operators import kmeans
from cardseg.operators.summaries import is_complete

SCHEMA = "features ARRAY<STRING>, stds ARRAY<DOUBLE>, loadings ARRAY<ARRAY<DOUBLE>>, centroids ARRAY<ARRAY<DOUBLE>>"


@dataclass(frozen=True)
class SegmentModel:
    features: tuple[str, ...]
    stds: tuple[float | None, ...]
    loadings: tuple[tuple[float, ...], ...]
    # One per segment; a segment without any holder, far from all points, never takes one.
    centroids: tuple[tuple[float, float], ...]

    @classmethod
    def from_fit(
        cls, scaler, components, model: kmeans.KMeansModel, mapping: list[int], segments: int | None = None
    ) -> "SegmentModel":
        """The fitted clusters under the segment numbers that ``mapping`` gives them, out of ``segments``."""
        ordered = [(math.inf, math.inf)] * (segments or model.k)
        for raw, seg in enumerate(mapping):
            ordered[seg] = model.centroids[raw]
        return cls(tuple(scaler.features), tuple(scaler.stds), tuple(components.loadings), tuple(tuple(c) for c in ordered))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (list(self.features), list(self.stds), [list(l) for l in self.loadings], [list(c) for c in self.centroids])
        return spark.createDataFrame([row], SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "SegmentModel":
        r = df.first()
        return cls(
            tuple(r["features"]),
            tuple(r["stds"]),
            tuple(tuple(x) for x in r["loadings"]),
            tuple(tuple(c) for c in r["centroids"]),
        )

    def projection(self) -> list[Column]:
        out = []
        for load in self.loadings:
            expr = None
            for f, s, w in zip(self.features, self.stds, load):
                if s is None or s == 0 or w == 0:
                    continue
                term = F.col(f).cast("double") * F.lit(w / s)
                expr = term if expr is None else expr + term
            out.append(expr if expr is not None else F.lit(0.0))
        return out

    def score(self, rows: DataFrame, keep: tuple[str, ...] = ("extract_ts",)) -> DataFrame:
        """Key, segment, pc1, pc2 and squared distance of every complete row (incomplete rows are dropped)."""
        complete = rows.where(is_complete(self.features))
        pcs = self.projection()
        staged = complete.select(KEY, *keep, pcs[0].alias("pc1"), pcs[1].alias("pc2"))
        segment, dist = kmeans.KMeansModel(self.centroids).assign([F.col("pc1"), F.col("pc2")])
        return staged.select(KEY, segment.cast("int").alias("segment"), "pc1", "pc2", dist.alias("sq_distance"), *keep)
