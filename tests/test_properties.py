"""Properties of the fits, and agreement with Spark ML given the same parameters."""

import numpy as np
import pytest
from pyspark.ml.clustering import GaussianMixture as SparkGMM
from pyspark.ml.clustering import KMeans as SparkKMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cardseg.operators import fitting, gmm, kmeans, silhouette
from cardseg.operators.gmm import Component, GaussianMixture
from cardseg.operators.plane import build_plane
from cardseg.plans import segments
from cardseg.sources.tables import card_summaries


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    centres = [(0.0, 0.0), (20.0, 0.0), (0.0, 20.0)]
    rows = []
    for truth, (cx, cy) in enumerate(centres):
        for i in range(100):
            rows.append((f"P{truth}_{i:03d}", float(cx + rng.normal()), float(cy + rng.normal()), truth))
    return spark.createDataFrame(rows, "CUST_ID STRING, pc1 DOUBLE, pc2 DOUBLE, truth INT")


def _agreement(labels, truth):
    table = {}
    for a, b in zip(labels, truth):
        table[(a, b)] = table.get((a, b), 0) + 1
    return all(sum(1 for (a, b) in table if a == x) == 1 for x in set(labels))


def test_planted_clusters_are_recovered(spark, planted):
    # A single seeded start can stop in a local optimum (seed 0 starts two centroids in one
    # blob here); the lowest-cost fit over a few seeds must find the planted groups.
    fits = kmeans.fit_many(planted, [(3, s) for s in range(5)])
    costs = {s: silhouette.score(planted, {"c": fits[(3, s)].centroids})["c"].cost for s in range(5)}
    best = fits[(3, min(costs, key=costs.get))]
    data = planted.select("pc1", "pc2", "truth").collect()
    labels = [min(range(3), key=lambda c: (r["pc1"] - best.centroids[c][0]) ** 2 + (r["pc2"] - best.centroids[c][1]) ** 2) for r in data]
    assert _agreement(labels, [r["truth"] for r in data])
    scored = silhouette.score(planted, {k: (best.centroids if k == 3 else kmeans.fit(planted, k, 1).centroids) for k in (2, 3, 4)})
    assert scored[3].mean > scored[2].mean and scored[3].mean > scored[4].mean
    mixtures = {s: gmm.fit(planted, k=3, seed=s) for s in range(5)}
    pts = np.array([(r["pc1"], r["pc2"]) for r in data])

    def loglik(m):
        logs = gmm.log_terms_np(
            np.array([c.weight for c in m.components]), np.array([c.mean for c in m.components]),
            np.array([c.cov for c in m.components]), pts[:, 0], pts[:, 1],
        )
        top = logs.max(axis=1)
        return float((top + np.log(np.exp(logs - top[:, None]).sum(axis=1))).sum())

    mixture = max(mixtures.values(), key=loglik)
    comp = gmm.assign(planted, mixture).join(planted.select("CUST_ID", "truth"), "CUST_ID").collect()
    assert _agreement([r["component"] for r in comp], [r["truth"] for r in comp])


def test_fit_does_not_depend_on_partitioning(spark, planted):
    one = kmeans.fit(planted.coalesce(1), k=3, seed=0)
    many = kmeans.fit(planted.repartition(7), k=3, seed=0)
    assert np.allclose(one.centroids, many.centroids, atol=1e-9)


def test_lloyd_cost_never_rises(spark, planted):
    starts = kmeans.start_points(planted, 4, 5, ("pc1", "pc2"))
    costs, cents = [], starts
    for _ in range(6):
        fit = kmeans.LloydFit(cents, ("pc1", "pc2"), max_rounds=1)
        fitting.run(planted, [fit])
        cents = fit.model().centroids
        costs.append(silhouette.score(planted, {"c": cents})["c"].cost)
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_em_likelihood_never_falls(spark, planted):
    pts = np.array([(r["pc1"], r["pc2"]) for r in planted.collect()])
    starts = kmeans.start_points(planted, 3, 0, ("pc1", "pc2"))
    model = gmm.initial(starts)
    previous = -np.inf
    for _ in range(6):
        fit = gmm.EMFit([], "pc1", "pc2")
        fit.current, fit.left = model, 1
        fitting.run(planted, [fit])
        model = fit.model()
        logs = gmm.log_terms_np(
            np.array([c.weight for c in model.components]),
            np.array([c.mean for c in model.components]),
            np.array([c.cov for c in model.components]),
            pts[:, 0],
            pts[:, 1],
        )
        top = logs.max(axis=1)
        ll = float((top + np.log(np.exp(logs - top[:, None]).sum(axis=1))).sum())
        assert ll >= previous - 1e-6
        previous = ll


def test_scoring_matches_spark_ml_given_its_parameters(spark, sf0001):
    plane = build_plane(card_summaries(spark, sf0001), keep=())
    data = VectorAssembler(inputCols=["pc1", "pc2"], outputCol="features").transform(plane.points)
    km = SparkKMeans(k=3, seed=0).fit(data)
    theirs = km.transform(data)
    ours = kmeans.KMeansModel(tuple(tuple(map(float, c)) for c in km.clusterCenters()))
    cluster, _ = ours.assign([F.col("pc1"), F.col("pc2")])
    mismatched = theirs.where(cluster != F.col("prediction")).count()
    assert mismatched == 0
    evaluator = ClusteringEvaluator(distanceMeasure="squaredEuclidean")
    assert silhouette.score(plane.points, {"m": ours.centroids})["m"].mean == pytest.approx(evaluator.evaluate(theirs), abs=1e-9)
    mix = SparkGMM(k=3, seed=0).fit(data)
    params = mix.gaussiansDF.collect()
    comps = tuple(
        Component(float(w), tuple(map(float, p["mean"])), (float(p["cov"][0, 0]), float(p["cov"][0, 1]), float(p["cov"][1, 1])))
        for w, p in zip(mix.weights, params)
    )
    post = GaussianMixture(comps).posteriors(F.col("pc1"), F.col("pc2"))
    probs = vector_to_array(F.col("probability"))
    scored = mix.transform(data).select(
        *[(post[i] - probs[i]).alias(f"d{i}") for i in range(3)],
        (F.greatest(probs[0], probs[1], probs[2]) - F.least(probs[0], probs[1], probs[2]) < 1e-4).alias("uniform"),
    )
    # Spark adds machine epsilon to each density, so points far from every component get a
    # uniform posterior there; scoring in log space keeps their real posterior.
    worst = scored.where(~F.col("uniform")).select(
        F.greatest(*[F.abs(F.col(f"d{i}")) for i in range(3)]).alias("d")
    ).agg(F.max("d")).first()[0]
    assert worst < 1e-6
    assert scored.where(F.col("uniform")).count() <= 0.01 * scored.count()


def test_scoring_plan_stays_in_the_jvm(spark, sf0001):
    seg = segments.segment_holders(spark, sf0001)
    plan = seg.labelled()._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
