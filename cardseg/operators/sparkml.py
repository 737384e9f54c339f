"""Segmenting with Spark ML's own seeded KMeans and GaussianMixture estimators.

Results depend on partitioning (the seeded initialisation and ``randomSplit``
sample per partition), so the deterministic fits in ``kmeans`` and ``gmm`` back the
reproducible queries; these give the engine's own answer for comparison.
"""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardseg import KEY


def _vectors(points: DataFrame, coords=("pc1", "pc2")) -> DataFrame:
    return VectorAssembler(inputCols=list(coords), outputCol="pca_features").transform(points.select(KEY, *coords))


def kmeans_segments(points: DataFrame, k: int = 3, seed: int = 0, max_iter: int = 20, tol: float = 1e-4) -> DataFrame:
    """Cluster and the centroid it was assigned to, per point."""
    data = _vectors(points)
    model = KMeans(featuresCol="pca_features", k=k, seed=seed, maxIter=max_iter, tol=tol).fit(data)
    centers = model.clusterCenters()
    cx = F.array(*[F.lit(float(c[0])) for c in centers])
    cy = F.array(*[F.lit(float(c[1])) for c in centers])
    out = model.transform(data).select(KEY, F.col("prediction").cast("int").alias("cluster"))
    return out.select(
        KEY,
        "cluster",
        F.element_at(cx, F.col("cluster") + 1).alias("centroid_pc1"),
        F.element_at(cy, F.col("cluster") + 1).alias("centroid_pc2"),
    )


def gmm_segments(points: DataFrame, k: int = 3, seed: int = 0, max_iter: int = 100, tol: float = 0.01) -> DataFrame:
    """Most probable component and the posteriors p0..p(k-1), per point."""
    data = _vectors(points)
    model = GaussianMixture(featuresCol="pca_features", k=k, seed=seed, maxIter=max_iter, tol=tol).fit(data)
    probs = vector_to_array(F.col("probability"))
    out = model.transform(data).select(KEY, F.col("prediction").cast("int").alias("component"), probs.alias("_p"))
    return out.select(KEY, "component", *[F.col("_p")[i].alias(f"p{i}") for i in range(k)])
