"""Watching the saved model, checked against plain calculations over the same rows."""

import datetime as dt
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from cardseg import FEATURES
from cardseg.operators import drift
from cardseg.operators.summaries import current_summaries, drop_incomplete
from cardseg.plans import jobs, monitoring
from cardseg.plans.tables import PublishedTable
from cardseg.session import shared_dir
from cardseg.sources.tables import card_summaries, read_table

DAY = dt.date(2026, 12, 31)


def current_rows(frame, keys):
    """The latest row per key, unless different ones tie there."""
    frame = frame.drop_duplicates()
    frame = frame[frame.extract_ts == frame.groupby(keys).extract_ts.transform("max")]
    return frame[~frame.duplicated(keys, keep=False)]


@pytest.fixture(scope="module")
def snapshots(sf001):
    rows = current_rows(pd.read_parquet(f"{sf001}/summary_snapshots.parquet"), ["CUST_ID", "snapshot_date"])
    return rows.dropna(subset=list(FEATURES))


def segments_of(model, rows):
    scaled = np.array([[r[f] / s if s else 0.0 for f, s in zip(model.features, model.stds)] for _, r in rows.iterrows()])
    points = scaled @ np.array(model.loadings).T
    return ((points[:, None] - np.array(model.centroids)) ** 2).sum(axis=2).argmin(axis=1)


def test_segment_drift_and_refit(spark, sf001, snapshots):
    model = jobs.saved_model(spark, sf001)
    old = segments_of(model, snapshots)
    held = Counter(zip(snapshots.snapshot_date, old.tolist()))
    per_date = Counter(snapshots.snapshot_date)
    got = {(r[0], r[1]): tuple(r[2:]) for r in monitoring.segment_drift_by_month(spark, sf001).collect()}
    assert got == {(d, s): (held[d, s], held[d, s] / n) for d, n in per_date.items() for s in range(3)}

    latest = snapshots.snapshot_date == snapshots.snapshot_date.max()
    rows = {r["CUST_ID"]: r for r in monitoring.refit_segment_model(spark, sf001).collect()}
    assert {c: r["old_segment"] for c, r in rows.items()} == dict(zip(snapshots.CUST_ID[latest], old[latest].tolist()))
    assert all(r["changed"] == (r["old_segment"] != r["new_segment"]) for r in rows.values())
    pairs = Counter((r["old_segment"], r["new_segment"]) for r in rows.values())
    stay = [sum(pairs[p[s], s] for s in range(3)) for p in permutations(range(3))]
    assert stay[0] == max(stay)
    # The successor is saved with its numbers, and refitting on the same rows changes nothing.
    saved = PublishedTable(spark, f"{shared_dir(spark)}/cardseg/tables/refitted_model")
    successor = jobs.load_model(saved.read())
    assert {c: r["new_segment"] for c, r in rows.items()} == dict(
        zip(snapshots.CUST_ID[latest], segments_of(successor, snapshots[latest]).tolist())
    )
    assert {r["CUST_ID"]: r for r in monitoring.refit_segment_model(spark, sf001).collect()} == rows
    day = drift.complete_snapshots(read_table(spark, sf001, "summary_snapshots").where(f"snapshot_date = DATE'{DAY}'"))
    assert monitoring.refit_on(day, successor)[1].where("changed").count() == 0
    assert monitoring.refit_on(day.limit(0), model)[1].count() == 0
    assert monitoring.refit_on(day.limit(2), model)[1].count() == 2


def test_one_date_never_affects_another(spark, sf0001):
    rows = read_table(spark, sf0001, "summary_snapshots")
    model = jobs.saved_model(spark, sf0001)
    shares = lambda part: {tuple(r) for r in drift.segment_shares(drift.complete_snapshots(part), model).collect()}
    assert shares(rows.where(f"snapshot_date = DATE'{DAY}'")) == {r for r in shares(rows) if r[0] == DAY}


def distance(a, b):
    a, b = np.sort(a), np.sort(b)
    values = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, values, "right") / len(a) - np.searchsorted(b, values, "right") / len(b)).max()


@pytest.mark.parametrize("range_rows", [drift.RANGE_ROWS, 1000])
def test_feature_drift(spark, sf001, snapshots, monkeypatch, range_rows):
    monkeypatch.setattr(drift, "RANGE_ROWS", range_rows)
    early = pd.read_parquet(f"{sf001}/card_summaries.parquet")
    early = early[early.extract_ts < jobs.MODEL_CUTOFF]
    base = current_rows(early, ["CUST_ID"]).dropna(subset=list(FEATURES))
    got = {(r["snapshot_date"], r["feature"]): r for r in monitoring.feature_drift_by_month(spark, sf001).collect()}
    assert len(got) == 17 * snapshots.snapshot_date.nunique()
    for (date, feature), r in got.items():
        month = snapshots[snapshots.snapshot_date == date][feature].to_numpy(dtype=float)
        values = base[feature].to_numpy(dtype=float)
        assert r["ks"] == pytest.approx(distance(values, month), abs=1e-12)
        assert r["mean_shift"] == pytest.approx((month.mean() - values.mean()) / values.std(ddof=1), abs=1e-9)


def test_feature_drift_of_ties_and_constants(spark):
    base = spark.createDataFrame([(0.0, 5.0)] * 3 + [(1.0, 5.0)], "a DOUBLE, b DOUBLE")
    month = spark.createDataFrame([(DAY, -0.0, 5.0)] * 3 + [(DAY, 1.0, 5.0)], "snapshot_date DATE, a DOUBLE, b DOUBLE")
    got = [tuple(r) for r in drift.feature_drift(base, month, ("a", "b")).collect()]
    assert sorted(got) == [(DAY, "a", 0.0, 0.0), (DAY, "b", 0.0, None)]
    assert drift.feature_drift(base.limit(0), month, ("a", "b")).count() == 0
    assert drift.feature_drift(base, month.limit(0), ("a", "b")).count() == 0


def test_segment_accuracy(spark, sf001):
    reviews = pd.read_parquet(f"{sf001}/holder_reviews.parquet").sort_values(["reviewed_ts", "review_id"])
    said = reviews.groupby("cust_id").tail(1).set_index("cust_id").spend_group
    known = {c: int(g.strip(" ").lower() != "low") for c, g in said.items() if (g or "").strip(" ").lower() in ("low", "medium", "high")}
    got = {r["model"]: r for r in monitoring.segment_accuracy(spark, sf001).collect()}
    assert set(got) == {"kmeans", "gmm"}
    for model, table in (("kmeans", jobs.segment_holders_kmeans), ("gmm", jobs.segment_holders_gmm)):
        cells = Counter((known[r["CUST_ID"]], int(r["segment"] != 0)) for r in table(spark, sf001).collect() if r["CUST_ID"] in known)
        tp, tn, fp, fn = cells[1, 1], cells[0, 0], cells[0, 1], cells[1, 0]
        assert tuple(got[model])[1:6] == (sum(cells.values()), tp, tn, fp, fn) and tp and tn
        assert got[model]["accuracy"] == round((tp + tn) / sum(cells.values()), 3)
        assert got[model]["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn), abs=5e-4)


def test_latest_review_counts(spark):
    day = dt.datetime(2027, 1, 5)
    rows = [
        (1, "a", "low", day),
        (2, "a", " HIGH ", day),
        (3, "b", "high", day),
        (4, "b", None, day + dt.timedelta(1)),
        (5, "c", "unclear", day),
        (6, "d", "Low", day),
        (6, "d", "Low", day),
    ]
    reviews = spark.createDataFrame(rows, "review_id LONG, cust_id STRING, spend_group STRING, reviewed_ts TIMESTAMP")
    assert sorted(map(tuple, monitoring.spend_classes(reviews).collect())) == [("a", 1), ("d", 0)]


def test_saved_model_follows_its_data(spark, sf0001, tmp_path):
    path = f"{tmp_path}/card_summaries.parquet"
    card_summaries(spark, sf0001).write.parquet(path)
    first = jobs.saved_model(spark, str(tmp_path))
    assert jobs.saved_model(spark, str(tmp_path)) == first
    extra = drop_incomplete(current_summaries(card_summaries(spark, sf0001))).limit(20)
    changed = card_summaries(spark, sf0001).join(extra.select("CUST_ID"), "CUST_ID", "left_anti")
    changed.select(*card_summaries(spark, sf0001).columns).write.mode("overwrite").parquet(path)
    assert jobs.saved_model(spark, str(tmp_path)) != first
