"""Segment models against plain numpy versions of their definitions (sf0.01)."""

import numpy as np
import pytest

import numpy_models as ref
from cardseg.plans import jobs, segments


@pytest.fixture(scope="module")
def expected(sf001):
    keys, x = ref.complete_holders(sf001)
    pts, comps, values, trace = ref.pca_points(x)
    return {"keys": keys, "x": x, "pts": pts, "comps": comps, "values": values, "trace": trace}


def test_pca_fit(spark, sf001, expected):
    rows = segments.pca_fit(spark, sf001).orderBy("component", "position").collect()
    loads = np.array([[r["loading"] for r in rows if r["component"] == c] for c in (1, 2)])
    assert np.allclose(loads, expected["comps"], atol=1e-9)
    ev = {r["component"]: (r["eigenvalue"], r["explained_variance"]) for r in rows}
    for c in (1, 2):
        assert ev[c][0] == pytest.approx(expected["values"][c - 1], rel=1e-9)
        assert ev[c][1] == pytest.approx(expected["values"][c - 1] / expected["trace"], rel=1e-9)


def test_pca_project(spark, sf001, expected):
    got = {r["CUST_ID"]: (r["pc1"], r["pc2"]) for r in segments.pca_project(spark, sf001).collect()}
    assert len(got) == len(expected["keys"])
    for key, p in zip(expected["keys"], expected["pts"]):
        assert got[key] == pytest.approx(tuple(p), abs=1e-9)


def test_kmeans_fit_and_cost(spark, sf001, expected):
    cents, labels, dist = ref.lloyd(expected["pts"], expected["keys"], 3, 0)
    rows = segments.kmeans_fit(spark, sf001).orderBy("cluster").collect()
    for r, c in zip(rows, cents):
        assert (r["pc1"], r["pc2"]) == pytest.approx(tuple(c), abs=1e-9)
        assert r["size"] == int((labels == r["cluster"]).sum())
    cost = segments.kmeans_cost(spark, sf001).first()
    assert cost["cost"] == pytest.approx(dist.sum(), rel=1e-9)
    assert cost["n"] == len(expected["keys"])


def test_silhouette_matches_pairwise(spark, sf001, expected):
    _, labels, _ = ref.lloyd(expected["pts"], expected["keys"], 3, 0)
    want, _ = ref.silhouette(expected["pts"], labels)
    got = segments.silhouette_k3(spark, sf001).first()["silhouette"]
    assert got == pytest.approx(want, abs=1e-9)


def test_sweep_matches_per_k_fits(spark, sf001, expected):
    rows = {r["k"]: r for r in segments.sweep(spark, sf001).collect()}
    assert sorted(rows) == list(range(2, 10))
    for k in (2, 5, 9):
        _, labels, dist = ref.lloyd(expected["pts"], expected["keys"], k, 0)
        want, _ = ref.silhouette(expected["pts"], labels)
        assert rows[k]["silhouette"] == pytest.approx(want, abs=1e-9)
        assert rows[k]["cost"] == pytest.approx(dist.sum(), rel=1e-9)


def test_labelled_and_high_low(spark, sf001, expected):
    _, labels, _ = ref.lloyd(expected["pts"], expected["keys"], 3, 0)
    purchases = expected["x"][:, ref.feature_index("PURCHASES")]
    seg = ref.renumber(labels, purchases, 3)
    got = {r["CUST_ID"]: r["segment"] for r in segments.labelled_accounts(spark, sf001).collect()}
    assert got == dict(zip(expected["keys"], seg.tolist()))
    limit = expected["x"][:, ref.feature_index("CREDIT_LIMIT")]
    lo, hi = np.quantile(purchases, 1 / 3), np.quantile(limit, 2 / 3)
    want = {k for k, p, c in zip(expected["keys"], purchases, limit) if c >= hi and p <= lo}
    assert {r["CUST_ID"] for r in segments.high_limit_low_spend(spark, sf001).collect()} == want


def test_gmm_fit_and_posteriors(spark, sf001, expected):
    w, m, c = ref.gmm_em(expected["pts"], expected["keys"])
    rows = segments.gmm_fit(spark, sf001).orderBy("component").collect()
    for r, wi, mi, ci in zip(rows, w, m, c):
        assert r["weight"] == pytest.approx(wi, rel=1e-7)
        assert (r["mean_pc1"], r["mean_pc2"]) == pytest.approx(tuple(mi), rel=1e-7, abs=1e-9)
        assert (r["cov11"], r["cov12"], r["cov22"]) == pytest.approx((ci[0, 0], ci[0, 1], ci[1, 1]), rel=1e-6, abs=1e-9)
    post = ref.posteriors(expected["pts"], w, m, c)
    got = {r["CUST_ID"]: r for r in segments.gmm_assign(spark, sf001).collect()}
    for key, p in zip(expected["keys"][:200], post[:200]):
        row = got[key]
        assert (row["p0"], row["p1"], row["p2"]) == pytest.approx(tuple(p), abs=1e-6)
        assert row["p0"] + row["p1"] + row["p2"] == pytest.approx(1.0, abs=1e-12)


def test_kmeans_holdout(spark, sf001, expected):
    pts, keys = expected["pts"], expected["keys"]
    _, labels, _ = ref.lloyd(pts, keys, 3, 0)
    seg = ref.renumber(labels, expected["x"][:, ref.feature_index("PURCHASES")], 3)
    train = ref.train_mask(keys)
    tkeys = [k for k, t in zip(keys, train) if t]
    cents, _, _ = ref.lloyd(pts[train], tkeys, 3, 0)
    refit = (((pts[:, None, :] - cents[None]) ** 2).sum(axis=2)).argmin(axis=1)
    overlap = [[int(((refit == c) & (seg == s) & train).sum()) for s in range(3)] for c in range(3)]
    mapping = ref.best_map(overlap)
    label = (seg != 0)[~train]
    pred = (np.array(mapping)[refit] != 0)[~train]
    want = {
        "tp": int((label & pred).sum()),
        "tn": int((~label & ~pred).sum()),
        "fp": int((~label & pred).sum()),
        "fn": int((label & ~pred).sum()),
    }
    got = jobs.kmeans_holdout(spark, sf001).first()
    assert {k: got[k] for k in want} == want


def test_segment_feature_importance(spark, sf001, expected):
    _, labels, _ = ref.lloyd(expected["pts"], expected["keys"], 3, 0)
    x = expected["x"]
    seg = ref.renumber(labels, x[:, ref.feature_index("PURCHASES")], 3)
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    rows = segments.segment_feature_importance(spark, sf001).collect()
    assert len(rows) == 3 * 17
    for r in rows:
        i = ref.feature_index(r["feature"])
        want = (x[seg == r["segment"], i].mean() - mean[i]) / std[i]
        assert r["z"] == pytest.approx(want, rel=1e-9, abs=1e-12)
        assert r["holders"] == int((seg == r["segment"]).sum())
    for s in range(3):
        ranked = sorted((r for r in rows if r["segment"] == s), key=lambda r: r["rank"])
        assert [abs(r["z"]) for r in ranked] == sorted((abs(r["z"]) for r in ranked), reverse=True)
