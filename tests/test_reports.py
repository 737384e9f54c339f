"""Report, stability and feed-by-segment queries against brute-force versions (sf0.01)."""

import itertools
import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

import numpy_models as ref
from cardseg import FEATURES
from cardseg.plans import feeds, jobs, segments
from helpers import duck


@pytest.fixture(scope="module")
def base(sf001):
    keys, x = ref.complete_holders(sf001)
    pts, _, _, _ = ref.pca_points(x)
    cents, labels, dist = ref.lloyd(pts, keys, 3, 0)
    purchases = x[:, FEATURES.index("PURCHASES")]
    seg = ref.renumber(labels, purchases, 3)
    return {"keys": keys, "x": x, "pts": pts, "labels": labels, "dist": dist, "seg": seg, "cents": cents}


def col(base, name):
    return base["x"][:, FEATURES.index(name)]


def test_feature_correlation(spark, sf001, base):
    want = np.corrcoef(base["x"], rowvar=False)
    rows = segments.feature_correlations(spark, sf001).collect()
    assert len(rows) == 17 * 17
    for r in rows:
        if np.isnan(want[r["i"], r["j"]]):
            assert r["corr"] is None
        else:
            assert r["corr"] == pytest.approx(want[r["i"], r["j"]], abs=1e-9)


def test_approx_feature_quantiles_rank_error(spark, sf001, base):
    n = len(base["keys"])
    for r in segments.approx_feature_quantiles(spark, sf001).collect():
        values = np.sort(col(base, r["feature"]))
        lo = np.searchsorted(values, r["value"], side="left")
        hi = np.searchsorted(values, r["value"], side="right")
        target = r["p"] * n
        assert hi > lo, "value must occur in the column"
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_high_limit_low_spend_outside_bands(spark, sf001, base):
    limit, purchases = col(base, "CREDIT_LIMIT"), col(base, "PURCHASES")
    got = {r["CUST_ID"] for r in segments.approx_high_limit_low_spend(spark, sf001).collect()}
    n = len(limit)

    def band(values, p):
        s = np.sort(values)
        return s[max(0, int(math.floor(p * n - 0.01 * n)))], s[min(n - 1, int(math.ceil(p * n + 0.01 * n)))]

    l_lo, l_hi = band(limit, 2 / 3)
    p_lo, p_hi = band(purchases, 1 / 3)
    for k, c, p in zip(base["keys"], limit, purchases):
        if (l_lo <= c <= l_hi) or (p_lo <= p <= p_hi):
            continue
        assert (k in got) == (c > l_hi and p < p_lo)


def test_top_spending_and_questions(spark, sf001, base):
    seg, purchases = base["seg"], col(base, "PURCHASES")
    rows = {r["segment"]: r for r in segments.top_spending_segment(spark, sf001).collect()}
    means = {s: purchases[seg == s].mean() for s in range(3)}
    order = sorted(means, key=lambda s: -means[s])
    for s in range(3):
        assert rows[s]["holders"] == int((seg == s).sum())
        assert rows[s]["avg_purchases"] == pytest.approx(means[s], rel=1e-12)
        assert rows[s]["spend_rank"] == order.index(s) + 1
    q = segments.segment_questions_report(spark, sf001).first()
    limit, balance = col(base, "CREDIT_LIMIT"), col(base, "BALANCE")
    low = purchases <= np.quantile(purchases, 1 / 3)
    lim = (limit >= np.quantile(limit, 2 / 3)) & low
    bal = (balance >= np.quantile(balance, 2 / 3)) & low
    assert q["top_segment"] == order[0]
    assert (q["limit_unused"], q["balance_unused"], q["both_unused"]) == (lim.sum(), bal.sum(), (lim & bal).sum())
    assert q["complete_holders"] == len(seg)


def test_segment_profile(spark, sf001, base):
    rows = segments.segment_profile(spark, sf001).collect()
    assert len(rows) == 3 * 17
    for r in rows:
        v = col(base, r["feature"])
        part = v[base["seg"] == r["segment"]]
        assert r["n"] == len(part)
        assert r["mean"] == pytest.approx(part.mean(), rel=1e-9, abs=1e-12)
        assert (r["min"], r["max"]) == (part.min(), part.max())
        lo, hi = np.quantile(v, 1 / 3), np.quantile(v, 2 / 3)
        want = "low" if part.mean() <= lo else "high" if part.mean() >= hi else "medium"
        assert r["tier"] == want


def test_segment_density(spark, sf001, base):
    got = {(r["x_col"], r["segment"], r["x_bin"], r["y_bin"]): r["n"] for r in segments.segment_density(spark, sf001).collect()}

    def bins(v):
        lo, hi = v.min(), v.max()
        if hi == lo:
            return np.zeros(len(v), dtype=int)
        return np.minimum(np.floor(20 * (v - lo) / (hi - lo)).astype(int), 19)

    want = {}
    yb = bins(col(base, "PURCHASES"))
    for name in ("CREDIT_LIMIT", "BALANCE"):
        xb = bins(col(base, name))
        for s, a, b in zip(base["seg"], xb, yb):
            want[(name, int(s), int(a), int(b))] = want.get((name, int(s), int(a), int(b)), 0) + 1
    assert got == want


def test_farthest_holders(spark, sf001, base):
    rows = segments.farthest_holders(spark, sf001).collect()
    order = sorted(range(len(base["keys"])), key=lambda i: (-base["dist"][i], base["keys"][i]))[:100]
    assert [r["CUST_ID"] for r in sorted(rows, key=lambda r: r["rank"])] == [base["keys"][i] for i in order]


def test_silhouette_per_segment(spark, sf001, base):
    _, s = ref.silhouette(base["pts"], base["labels"])
    rows = {r["segment"]: r for r in segments.silhouette_per_segment(spark, sf001).collect()}
    for seg_id in range(3):
        mask = base["seg"] == seg_id
        assert rows[seg_id]["holders"] == int(mask.sum())
        assert rows[seg_id]["mean_silhouette"] == pytest.approx(s[mask].mean(), abs=1e-9)
    approx = segments.approx_silhouette(spark, sf001).first()["silhouette"]
    assert approx == pytest.approx(s.mean(), abs=0.01)


def test_seed_stability(spark, sf001, base):
    labels = {seed: ref.lloyd(base["pts"], base["keys"], 3, seed)[1] for seed in range(5)}
    got = {(r["seed_a"], r["seed_b"]): r["agree_share"] for r in segments.kmeans_seed_stability(spark, sf001).collect()}
    for a, b in itertools.combinations(range(5), 2):
        overlap = [[int(((labels[b] == c) & (labels[a] == s)).sum()) for s in range(3)] for c in range(3)]
        mapping = ref.best_map(overlap)
        agree = sum(overlap[c][mapping[c]] for c in range(3))
        assert got[(a, b)] == pytest.approx(agree / len(base["keys"]))


def test_kmeans_gmm_agreement(spark, sf001, base):
    w, m, c = ref.gmm_em(base["pts"], base["keys"])
    comp = ref.posteriors(base["pts"], w, m, c).argmax(axis=1)
    soft = ref.renumber(comp, col(base, "PURCHASES"), 3)
    got = {(r["kmeans_segment"], r["gmm_segment"]): r["holders"] for r in segments.kmeans_gmm_agreement(spark, sf001).collect()}
    want = {}
    for a, b in zip(base["seg"], soft):
        want[(int(a), int(b))] = want.get((int(a), int(b)), 0) + 1
    assert got == want


def test_segment_holders_jobs(spark, sf001, base):
    got = {r["CUST_ID"]: r for r in jobs.segment_holders_kmeans(spark, sf001).collect()}
    for k, s, d in zip(base["keys"], base["seg"], base["dist"]):
        assert got[k]["segment"] == s and got[k]["sq_distance"] == pytest.approx(d, rel=1e-9, abs=1e-12)
    soft = {r["CUST_ID"]: r for r in jobs.segment_holders_gmm(spark, sf001).collect()}
    for r in list(soft.values())[:300]:
        probs = [r["p0"], r["p1"], r["p2"]]
        assert sum(probs) == pytest.approx(1.0, abs=1e-12) and probs.index(max(probs)) == r["segment"]


def test_score_new_summaries_law(spark, sf001):
    merged = {r["CUST_ID"]: (r["segment"], r["extract_ts"]) for r in jobs.score_new_summaries(spark, sf001).collect()}
    from collections import Counter

    from cardseg.functions.columns import before
    from cardseg.operators import summaries
    from cardseg.sources.tables import card_summaries

    model = jobs.load_model(jobs.fit_saved_model(spark, card_summaries(spark, sf001)))
    direct = model.score(summaries.current_summaries(card_summaries(spark, sf001)))
    assert merged == {r["CUST_ID"]: (r["segment"], r["extract_ts"]) for r in direct.collect()}
    early = summaries.current_summaries(card_summaries(spark, sf001).where(before("extract_ts", jobs.MODEL_CUTOFF)))
    first = {r["CUST_ID"]: r["segment"] for r in model.score(early).collect()}
    want = Counter((first[key], segment) for key, (segment, _) in merged.items() if key in first)
    moves = {(r["from_segment"], r["to_segment"]): r["holders"] for r in jobs.segment_migration(spark, sf001).collect()}
    assert moves == want


def _segment_frame(base):
    return pd.DataFrame({"CUST_ID": base["keys"], "segment": base["seg"].astype(int)})


def test_spend_by_segment_queries(spark, sf001, base):
    con = duck(sf001)
    con.register("segs", _segment_frame(base))
    clean = f"({feeds.DEDUPE_CARD_TXNS_SQL})"
    window = "txn_ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND txn_ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'"
    monthly = con.execute(
        f"SELECT segment, CAST(date_trunc('month', txn_ts) AS DATE), sum(amount), count(*), count(DISTINCT t.cust_id) "
        f"FROM {clean} t JOIN segs ON t.cust_id = segs.CUST_ID "
        f"WHERE {window} AND kind IN ('purchase', 'installment_purchase') GROUP BY ALL"
    ).fetchall()
    got = {(r[0], r[1]): r[2:] for r in feeds.monthly_spend_by_segment(spark, sf001).collect()}
    assert len(got) == len(monthly)
    for seg, month, spend, txns, holders in monthly:
        g = got[(seg, month)]
        assert g[0] == pytest.approx(spend) and (g[1], g[2]) == (txns, holders)
    by_cat = con.execute(
        f"SELECT segment, coalesce(m.category, 'unknown'), sum(amount), count(*), count(DISTINCT t.cust_id) "
        f"FROM {clean} t JOIN segs ON t.cust_id = segs.CUST_ID LEFT JOIN merchants m ON t.merchant_id = m.merchant_id "
        f"WHERE {window} AND kind IN ('purchase', 'installment_purchase', 'refund') GROUP BY ALL"
    ).fetchall()
    got = {(r[0], r[1]): r[2:] for r in feeds.merchant_spend_by_segment(spark, sf001).collect()}
    assert len(got) == len(by_cat)
    for seg, cat, spend, txns, holders in by_cat:
        g = got[(seg, cat)]
        assert g[0] == pytest.approx(spend) and (g[1], g[2]) == (txns, holders)
    top = con.execute(
        f"SELECT segment, t.merchant_id, sum(amount) AS net FROM {clean} t JOIN segs ON t.cust_id = segs.CUST_ID "
        f"WHERE {window} AND kind IN ('purchase', 'installment_purchase', 'refund') AND t.merchant_id IS NOT NULL GROUP BY ALL"
    ).fetchall()
    got = feeds.top_merchants_per_segment(spark, sf001).collect()
    for seg in range(3):
        ranked = sorted((r for r in top if r[0] == seg), key=lambda r: (-r[2], r[1]))[:10]
        mine = sorted((r for r in got if r["segment"] == seg), key=lambda r: r["rank"])
        assert [r["merchant_id"] for r in mine] == [r[1] for r in ranked]


def test_merchant_name_keys(spark, sf001):
    con = duck(sf001)
    rows = con.execute("SELECT merchant_id, merchant_name FROM merchants").fetchall()
    key = {m: " ".join(unicodedata.normalize("NFC", n).split()).casefold() for m, n in rows}
    got = {r["merchant_id"]: r for r in feeds.merchant_name_keys(spark, sf001).collect()}
    for m, k in key.items():
        same = [x for x, y in key.items() if y == k]
        assert got[m]["name_key"] == k and got[m]["canonical_id"] == min(same) and got[m]["ids_sharing"] == len(same)


def test_sparkml_segment_laws(spark, sf001):
    rows = segments.sparkml_kmeans_segments(spark, sf001).collect()
    cents = {r["cluster"]: (r["centroid_pc1"], r["centroid_pc2"]) for r in rows}
    assert set(cents) <= {0, 1, 2}
    pts = {r["CUST_ID"]: (r["pc1"], r["pc2"]) for r in segments.pca_project(spark, sf001).collect()}
    for r in rows[:500]:
        x, y = pts[r["CUST_ID"]]
        d = {c: (x - cx) ** 2 + (y - cy) ** 2 for c, (cx, cy) in cents.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
    for r in segments.sparkml_gmm_segments(spark, sf001).collect()[:500]:
        probs = [r["p0"], r["p1"], r["p2"]]
        assert sum(probs) == pytest.approx(1.0, abs=1e-9) and probs.index(max(probs)) == r["component"]


def _holdout_counts(seg, refit_labels, mapping, train):
    label = (seg != 0)[~train]
    pred = (np.array(mapping)[refit_labels] != 0)[~train]
    return {
        "tp": int((label & pred).sum()),
        "tn": int((~label & ~pred).sum()),
        "fp": int((~label & pred).sum()),
        "fn": int((label & ~pred).sum()),
    }


def test_kmeans_holdout_pieces(spark, sf001, base):
    pts, keys, seg = base["pts"], base["keys"], base["seg"]
    train = ref.train_mask(keys)
    cents, _, _ = ref.lloyd(pts[train], [k for k, t in zip(keys, train) if t], 3, 0)
    refit = (((pts[:, None, :] - cents[None]) ** 2).sum(axis=2)).argmin(axis=1)
    overlap = [[int(((refit == c) & (seg == s) & train).sum()) for s in range(3)] for c in range(3)]
    mapping = ref.best_map(overlap)
    aligned = {r["refit_cluster"]: (r["segment"], r["overlap"]) for r in segments.align_labels(spark, sf001).collect()}
    assert aligned == {c: (mapping[c], overlap[c][mapping[c]]) for c in range(3)}
    counts = _holdout_counts(seg, refit, mapping, train)
    assert segments.confusion_matrix(spark, sf001).first().asDict() == counts
    m = segments.classification_metrics(spark, sf001).first()
    n = sum(counts.values())
    assert m["accuracy"] == round((counts["tp"] + counts["tn"]) / n, 3)
    classes = {r["CUST_ID"]: (r["segment"], r["class"]) for r in segments.binarize_label(spark, sf001).collect()}
    assert all(c == (0 if s == 0 else 1) for s, c in classes.values())


def test_gmm_holdout(spark, sf001, base):
    pts, keys = base["pts"], base["keys"]
    w, m, c = ref.gmm_em(pts, keys)
    full = ref.renumber(ref.posteriors(pts, w, m, c).argmax(axis=1), col(base, "PURCHASES"), 3)
    train = ref.train_mask(keys)
    tw, tm, tc = ref.gmm_em(pts[train], [k for k, t in zip(keys, train) if t])
    refit = ref.posteriors(pts, tw, tm, tc).argmax(axis=1)
    overlap = [[int(((refit == a) & (full == s) & train).sum()) for s in range(3)] for a in range(3)]
    want = _holdout_counts(full, refit, ref.best_map(overlap), train)
    got = segments.gmm_holdout(spark, sf001).first()
    assert {k: got[k] for k in want} == want
    compared = segments.compare_models(spark, sf001).collect()
    own = {"kmeans": segments.classification_metrics(spark, sf001).first(), "gmm": got}
    values = {(r["metric"], r["model"]): r["value"] for r in compared}
    assert values == {(m, name): row[m] for name, row in own.items() for m in ("accuracy", "precision", "recall", "f1")}
    for r in compared:
        better = [v for (metric, _), v in values.items() if metric == r["metric"] and v > r["value"]]
        assert r["rank"] == 1 + len(better)


def test_scaled_features_have_unit_deviation(spark, sf001):
    from pyspark.sql import functions as F

    stds = segments.scaled_features(spark, sf001).groupBy("position").agg(F.stddev_samp("scaled").alias("s")).collect()
    assert len(stds) == 17
    assert all(r["s"] == pytest.approx(1.0, abs=1e-9) or r["s"] == 0.0 for r in stds)


def test_high_balance_low_spend(spark, sf001, base):
    balance, purchases = col(base, "BALANCE"), col(base, "PURCHASES")
    kept = (balance >= np.quantile(balance, 2 / 3)) & (purchases <= np.quantile(purchases, 1 / 3))
    want = {k: (s, b, p) for k, s, b, p, keep in zip(base["keys"], base["seg"], balance, purchases, kept) if keep}
    assert {r[0]: tuple(r)[1:] for r in segments.high_balance_low_spend(spark, sf001).collect()} == want and want


def test_choose_k(spark, sf001, base):
    """Both picks from fits and scores made here, pair by pair for the silhouette."""
    pts = base["pts"]
    distance = ((pts[:, None] - pts) ** 2).sum(axis=2)
    silhouette, cost = {}, {}
    for k in range(2, 10):
        _, labels, squared = ref.lloyd(pts, base["keys"], k, 0)
        cost[k] = squared.sum()
        held = np.eye(k)[labels]
        sizes = held.sum(axis=0)
        to = distance @ held
        own = to[np.arange(len(pts)), labels] / np.maximum(sizes[labels] - 1, 1)
        mean = to / np.maximum(sizes, 1)
        mean[:, sizes == 0] = np.inf
        mean[np.arange(len(pts)), labels] = np.inf
        other = mean.min(axis=1)
        silhouette[k] = np.where(sizes[labels] > 1, (other - own) / np.maximum(own, other), 0.0).mean()
    bend = {k: cost[k - 1] - 2 * cost[k] + cost[k + 1] for k in range(3, 9)}
    got = {r["method"]: (r["k"], r["score"]) for r in segments.choose_k(spark, sf001).collect()}
    for method, scores in (("silhouette", silhouette), ("elbow", bend)):
        best = max(scores, key=lambda k: (scores[k], -k))
        assert got[method] == (best, pytest.approx(scores[best], rel=1e-6))


def test_choose_segment_count_flags(spark, sf001):
    rows = jobs.choose_segment_count(spark, sf001).collect()
    assert sorted(r["k"] for r in rows) == list(range(2, 10))
    assert sum(r["best_by_silhouette"] for r in rows) == 1 and sum(r["best_by_elbow"] for r in rows) == 1
    by_k = {r["k"]: r for r in rows}
    best = max((r for r in rows if r["silhouette"] is not None), key=lambda r: (r["silhouette"], -r["k"]))
    assert best["best_by_silhouette"]
    d2 = {k: by_k[k - 1]["cost"] - 2 * by_k[k]["cost"] + by_k[k + 1]["cost"] for k in range(3, 9)}
    assert by_k[max(d2, key=lambda k: (d2[k], -k))]["best_by_elbow"]


def test_kmeans_best_of_seeds(spark, sf001, base):
    rows = {r["seed"]: r for r in segments.kmeans_best_of_seeds(spark, sf001).collect()}
    costs = {s: ref.lloyd(base["pts"], base["keys"], 3, s)[2].sum() for s in range(5)}
    for s in range(5):
        assert rows[s]["cost"] == pytest.approx(costs[s], rel=1e-9)
    assert [s for s in range(5) if rows[s]["chosen"]] == [min(costs, key=lambda s: (costs[s], s))]
