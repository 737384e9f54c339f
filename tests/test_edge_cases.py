"""Hand-sized inputs for the cases the delivered tables rarely or never show."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardseg import FEATURES
from cardseg.operators import evaluate, fitting, gmm, kmeans, quantiles, silhouette, summaries
from cardseg.operators.features import Components, Scaler, feature_moments, scale_features
from cardseg.operators.quantiles import exact_quantiles
from cardseg.operators.merchants import normalise_name
from cardseg.sources.schemas import CARD_SUMMARIES

UTC = dt.timezone.utc


def summary_row(cust, ts, balance=1.0, minimum=1.0, **over):
    values = {f: 0.5 for f in FEATURES}
    values.update({"BALANCE": balance, "MINIMUM_PAYMENTS": minimum, "CASH_ADVANCE_TRX": 1, "PURCHASES_TRX": 2, "TENURE": 12})
    values.update(over)
    return tuple([cust] + [values[f] for f in FEATURES] + [ts])


def test_latest_row_rules(spark):
    t1, t2 = dt.datetime(2027, 1, 2, tzinfo=UTC), dt.datetime(2027, 1, 5, tzinfo=UTC)
    rows = [
        summary_row("A", t1, balance=1.0),
        summary_row("A", t2, balance=2.0),  # corrected re-send wins
        summary_row("B", t1),
        summary_row("B", t1),  # identical repeat counts once
        summary_row("C", t2, balance=1.0),
        summary_row("C", t2, balance=3.0),  # two different rows at the latest time: left out
        summary_row("D", t1, minimum=None),  # incomplete
        summary_row("E", t1, balance=float("inf")),  # infinite is not missing
        summary_row("F", t1, balance=float("nan")),  # NaN is missing
        summary_row("c", t1),  # keys compare exactly
    ]
    raw = spark.createDataFrame(rows, CARD_SUMMARIES)
    current = {r["CUST_ID"]: r for r in summaries.current_summaries(raw).collect()}
    assert sorted(current) == ["A", "B", "D", "E", "F", "c"]
    assert current["A"]["BALANCE"] == 2.0
    complete = {r["CUST_ID"] for r in summaries.drop_incomplete(summaries.current_summaries(raw)).collect()}
    assert complete == {"A", "B", "E", "c"}
    counts = summaries.row_counts(raw).first().asDict()
    assert counts == {"total": 10, "holders": 7, "current": 6, "complete": 4, "dropped": 2}
    dup = {r["CUST_ID"]: r for r in summaries.duplicate_summary_report(raw).collect()}
    assert dup["B"]["conflict"] is False and dup["A"]["conflict"] is True and dup["C"]["distinct_rows"] == 2


def test_validation_reasons(spark):
    t = dt.datetime(2027, 1, 2, tzinfo=UTC)
    rows = [
        summary_row("  ", t),
        summary_row("G", t, minimum=None),
        summary_row("H", t, PURCHASES=-1.0),
        summary_row("I", t, PRC_FULL_PAYMENT=1.5),
        summary_row("J", t),
    ]
    got = {r["CUST_ID"]: r["reason"] for r in summaries.summary_validation(spark.createDataFrame(rows, CARD_SUMMARIES)).collect()}
    assert got == {"  ": "blank_id", "G": "missing_value", "H": "negative_amount", "I": "bad_share", "J": None}


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 3.0)], "a DOUBLE, b DOUBLE").withColumn("CUST_ID", F.lit("x"))
    scaler = Scaler.from_moments(feature_moments(df, ("a", "b")))
    got = sorted((r["position"], r["scaled"]) for r in scale_features(df, scaler).collect())
    assert [v for p, v in got if p == 0] == [0.0, 0.0]
    assert [v for p, v in got if p == 1] == pytest.approx([1 / math.sqrt(2), 3 / math.sqrt(2)])


def test_component_sign_rule(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(200, 1))
    data = np.hstack([-3 * base + rng.normal(scale=0.1, size=(200, 1)), base, rng.normal(size=(200, 1))])
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a DOUBLE, b DOUBLE, c DOUBLE")
    m = feature_moments(df, ("a", "b", "c"))
    comps = Components.from_moments(m, Scaler.from_moments(m))
    for load in comps.loadings:
        lead = max(range(3), key=lambda i: (abs(load[i]), -i))
        assert load[lead] > 0
        assert sum(v * v for v in load) == pytest.approx(1.0)


def points(spark, coords):
    return spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(coords)], "CUST_ID STRING, pc1 DOUBLE, pc2 DOUBLE")


def test_two_pairs_silhouette_and_cost(spark):
    pts = points(spark, [(0, 0), (0, 2), (10, 0), (10, 2)])
    scored = silhouette.score(pts, {"m": [(0.0, 1.0), (10.0, 1.0)]})["m"]
    assert scored.mean == pytest.approx(0.960784, abs=1e-6)
    assert scored.cost == pytest.approx(4.0)
    single = points(spark, [(0, 0), (0, 2), (10, 0), (10, 2), (30, 1)])
    assert silhouette.score(single, {"m": [(0.0, 1.0), (10.0, 1.0), (30.0, 1.0)]})["m"].mean == pytest.approx(0.768627, abs=1e-6)
    one = points(spark, [(0, 0), (0, 2)])
    assert silhouette.score(one, {"m": [(0.0, 1.0), (50.0, 50.0)]})["m"].mean is None


def test_fewer_points_than_k_and_empty_cluster(spark):
    pts = points(spark, [(0, 0), (1, 1)])
    assert kmeans.fit(pts, k=5).k == 2
    fit = kmeans.LloydFit([(0.0, 0.0), (100.0, 100.0)], ("pc1", "pc2"))
    fitting.run(points(spark, [(0, 0), (1, 0), (0, 1)]), [fit])
    model = fit.model()
    assert model.centroids[1] == (100.0, 100.0)
    assert model.centroids[0] == pytest.approx((1 / 3, 1 / 3))


def test_ties_go_to_lower_cluster(spark):
    model = kmeans.KMeansModel(((0.0, 0.0), (2.0, 0.0)))
    out = kmeans.assign(points(spark, [(1, 0)]), model).first()
    assert out["cluster"] == 0 and out["sq_distance"] == 1.0


def test_far_outlier_gets_a_real_posterior(spark):
    model = gmm.GaussianMixture(
        (
            gmm.Component(0.5, (0.0, 0.0), (1.0, 0.0, 1.0)),
            gmm.Component(0.3, (5.0, 0.0), (1.0, 0.0, 1.0)),
            gmm.Component(0.2, (0.0, 5.0), (1.0, 0.0, 1.0)),
        )
    )
    row = gmm.assign(points(spark, [(80, -80)]), model).first()
    assert row["component"] == 1 and row["p1"] > 0.99
    assert row["p0"] + row["p1"] + row["p2"] == pytest.approx(1.0)


def test_alignment_and_metrics():
    # Swapped ids: raw comparison says 1/3 agree, aligned says all agree.
    overlap = [[0, 1, 0], [1, 0, 0], [0, 0, 1]]
    assert evaluate.best_matching(overlap) == [1, 0, 2]
    assert evaluate.best_matching([[1, 1], [1, 1]]) == [0, 1]
    cells = {("test", 0, 1): 1, ("test", 1, 0): 1, ("test", 2, 2): 1}
    counts = evaluate.confusion_counts(cells, evaluate.best_matching(overlap))
    assert counts["tp"] + counts["tn"] == 3


def test_metric_rounding_and_zero_denominators(spark):
    got = evaluate.holdout_row(spark, "m", {"tp": 3, "tn": 2, "fp": 1, "fn": 2}).first()
    assert (got["accuracy"], got["precision"], got["recall"], got["f1"]) == (0.625, 0.75, 0.6, 0.667)
    none = evaluate.holdout_row(spark, "m", {"tp": 0, "tn": 2, "fp": 0, "fn": 0}).first()
    assert none["accuracy"] == 1.0 and none["precision"] is None and none["recall"] is None and none["f1"] is None
    assert spark.range(1).select(F.bround(F.lit(0.0625), 3)).first()[0] == 0.062


def test_binarize_null_is_positive(spark):
    df = spark.createDataFrame([(0,), (2,), (None,)], "segment INT")
    assert [r[0] for r in df.select(evaluate.binarize(F.col("segment"))).collect()] == [0, 1, 1]


def test_exact_quantiles_with_ties(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([np.zeros(300), rng.exponential(100, 700).round(2), [1e9]])
    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE").repartition(5)
    got = exact_quantiles(df, ["x"], [1 / 3, 0.5, 2 / 3, 0.99])
    for p in (1 / 3, 0.5, 2 / 3, 0.99):
        assert got[("x", p)] == pytest.approx(np.quantile(values, p), rel=1e-12)


def test_exact_quantiles_from_rough_proposals(spark, monkeypatch):
    """With a sketch of a few values the ranks are found in several rounds, and are the same."""
    monkeypatch.setattr(quantiles, "ACCURACY", 10)
    monkeypatch.setattr(quantiles, "MARGIN", 0.01)
    rng = np.random.default_rng(8)
    values = np.concatenate([np.full(2000, 3.0), rng.normal(3, 1, 3000), [1e300, -1e300]])
    df = spark.createDataFrame([(float(v), None) for v in values] + [(None, None)], "x DOUBLE, y DOUBLE").repartition(3)
    probs = [0.0, 0.25, 1 / 3, 0.5, 2 / 3, 1.0]
    got = exact_quantiles(df, ["x", "y"], probs)
    assert all(got[("y", p)] is None for p in probs)
    assert [got[("x", p)] for p in probs] == [pytest.approx(np.quantile(values, p), rel=1e-12) for p in probs]


def test_split_is_stable_and_independent(spark):
    df = spark.createDataFrame([(f"C{i}",) for i in range(1000)], "CUST_ID STRING")
    one = {r[0]: r[1] for r in evaluate.train_test_split(df).collect()}
    other = {r[0]: r[1] for r in evaluate.train_test_split(df.repartition(7).where(F.col("CUST_ID") < "C5")).collect()}
    assert all(one[k] == v for k, v in other.items())
    share = sum(v == "train" for v in one.values()) / len(one)
    assert 0.65 < share < 0.75


def test_name_key():
    # Made-up merchant names for the test.
    assert normalise_name("  CAFÉ   Grand\tHotel ") == normalise_name("Café Grand Hotel")
    assert normalise_name("STRASSE") == normalise_name("straße")


def test_text_feature_is_refused(spark):
    from cardseg.operators.plane import build_plane

    # Made-up extract row with a feature delivered as text.
    row = summary_row("A", dt.datetime(2027, 1, 2, tzinfo=UTC))
    df = spark.createDataFrame([row], CARD_SUMMARIES).withColumn("BALANCE", F.col("BALANCE").cast("string"))
    with pytest.raises(ValueError, match="BALANCE"):
        build_plane(df, persist=False)


def test_unaligned_holdout_compares_raw_numbers():
    cells = {("train", 0, 1): 5, ("train", 1, 0): 5, ("test", 0, 1): 3, ("test", 1, 0): 2}
    overlap = evaluate.train_overlap(cells, 2, 2)
    aligned = evaluate.confusion_counts(cells, evaluate.best_matching(overlap))
    raw = evaluate.confusion_counts(cells, [0, 1])
    assert aligned == {"tp": 3, "tn": 2, "fp": 0, "fn": 0}
    assert raw == {"tp": 0, "tn": 0, "fp": 2, "fn": 3}
