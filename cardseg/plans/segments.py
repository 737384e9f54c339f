"""Segmentation queries over a data folder.

Each function takes a Spark session and a folder holding the ``card_summaries``
table and returns a DataFrame. They share one shape: clean the extract, fit the
scaler and components in one aggregate, materialise the projected points once,
then fit models with one aggregate per round and score holders with column
expressions built from the fitted parameters. No query joins holder rows to each
other or moves them through the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardseg import FEATURES, KEY
from cardseg.operators import evaluate, fitting, gmm, kmeans, silhouette, sparkml, summaries
from cardseg.operators.features import Scaler, assemble_features, feature_correlation, scale_features, scaler_stats
from cardseg.operators.plane import Plane, build_plane, project
from cardseg.operators.quantiles import approx_cut_points, approx_quantiles, exact_quantiles
from cardseg.plans.tables import PublishedTable
from cardseg.session import materialize
from cardseg.session import shared_dir
from cardseg.sources.tables import card_summaries

SWEEP_KS = tuple(range(2, 10))

# Reference SQL (DuckDB, tables as views under their names) stating what some queries return.

_FEATURE_LIST = ", ".join(FEATURES)
_COMPLETE = " AND ".join(f"{f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))" for f in FEATURES)

CURRENT_SUMMARIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_summaries),
latest AS (SELECT CUST_ID, max(extract_ts) AS ts FROM d GROUP BY CUST_ID),
top AS (SELECT d.* FROM d JOIN latest l ON d.CUST_ID = l.CUST_ID AND d.extract_ts = l.ts),
single AS (SELECT CUST_ID FROM top GROUP BY CUST_ID HAVING count(*) = 1)
SELECT top.* FROM top WHERE CUST_ID IN (SELECT CUST_ID FROM single)
"""

COMPLETE_HOLDERS_SQL = f"""
SELECT CUST_ID, {_FEATURE_LIST} FROM ({CURRENT_SUMMARIES_SQL}) c WHERE {_COMPLETE}
"""

ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM card_summaries) AS total,
       (SELECT count(DISTINCT CUST_ID) FROM card_summaries) AS holders,
       (SELECT count(*) FROM ({CURRENT_SUMMARIES_SQL}) c) AS current,
       (SELECT count(*) FROM ({COMPLETE_HOLDERS_SQL}) k) AS complete,
       (SELECT count(*) FROM ({CURRENT_SUMMARIES_SQL}) c) - (SELECT count(*) FROM ({COMPLETE_HOLDERS_SQL}) k) AS dropped
"""

PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CUST_ID) AS INTEGER) AS rank, *
FROM ({COMPLETE_HOLDERS_SQL}) k ORDER BY CUST_ID LIMIT 3
"""

FEATURE_NULL_PROFILE_SQL = (
    f"WITH c AS ({CURRENT_SUMMARIES_SQL}), g AS (SELECT *, "
    + " + ".join(f"CAST(({f} IS NULL OR isnan(CAST({f} AS DOUBLE))) AS INTEGER)" for f in FEATURES)
    + " AS gaps FROM c) "
    + " UNION ALL ".join(
        f"SELECT {i} AS position, '{f}' AS feature, count(*) AS rows, count(*) FILTER ({f} IS NULL) AS nulls, "
        f"count(*) FILTER (isnan(CAST({f} AS DOUBLE))) AS nans, "
        f"count(*) FILTER (({f} IS NULL OR isnan(CAST({f} AS DOUBLE))) AND gaps = 1) AS only_gap FROM g"
        for i, f in enumerate(FEATURES)
    )
)

DUPLICATE_SUMMARY_REPORT_SQL = """
WITH per_row AS (SELECT *, count(*) AS n FROM card_summaries GROUP BY ALL)
SELECT CUST_ID, sum(n)::BIGINT AS deliveries, count(*) AS distinct_rows, min(extract_ts) AS first_ts,
       max(extract_ts) AS last_ts, count(*) > 1 AS conflict
FROM per_row GROUP BY CUST_ID HAVING sum(n) > 1
"""

ASSEMBLE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT CUST_ID, {i} AS position, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM ({COMPLETE_HOLDERS_SQL}) k"
    for i, f in enumerate(FEATURES)
)

SCALER_FIT_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{f}' AS feature, count(*) AS n, avg({f}) AS mean, stddev_samp({f}) AS std "
    f"FROM ({COMPLETE_HOLDERS_SQL}) k"
    for i, f in enumerate(FEATURES)
)

TRAIN_TEST_SPLIT_SQL = f"""
SELECT CUST_ID,
       CASE WHEN CAST('0x' || substr(md5('6118:' || CUST_ID), 1, 8) AS BIGINT) < {int(0.7 * 2**32)}
            THEN 'train' ELSE 'test' END AS split
FROM ({COMPLETE_HOLDERS_SQL}) k
"""

SUMMARY_VALIDATION_SQL = f"""
SELECT CUST_ID, extract_ts, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE
    WHEN trim(CUST_ID) = '' THEN 'blank_id'
    WHEN NOT ({_COMPLETE}) THEN 'missing_value'
    WHEN {" OR ".join(f"{c} < 0" for c in summaries.NON_NEGATIVE)} THEN 'negative_amount'
    WHEN {" OR ".join(f"{c} < 0 OR {c} > 1" for c in summaries.SHARES)} THEN 'bad_share'
  END AS reason FROM card_summaries)
"""

COORDS = ("pc1", "pc2")
REPORT_COLUMNS = ("PURCHASES", "CREDIT_LIMIT", "BALANCE", "extract_ts")


def _xy() -> list[Column]:
    return [F.col(c) for c in COORDS]


# ---------------------------------------------------------------- cleaning


def current_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.current_summaries(card_summaries(spark, data_dir))


def current_summaries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest row per holder as a table keyed by CUST_ID (a new version each run)."""
    table = PublishedTable(spark, f"{shared_dir(spark)}/cardseg/tables/current_summaries")
    return spark.read.parquet(table.publish(current_holders(spark, data_dir)))


def complete_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.drop_incomplete(current_holders(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.row_counts(card_summaries(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return summaries.preview(complete_holders(spark, data_dir), n)


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.feature_null_profile(current_holders(spark, data_dir))


def duplicate_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.duplicate_summary_report(card_summaries(spark, data_dir))


# ---------------------------------------------------------------- features


def assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_features(complete_holders(spark, data_dir))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaler_stats(complete_holders(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = complete_holders(spark, data_dir)
    return scale_features(complete, Scaler.fit(complete))


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=(), persist=False)
    return plane.components.table(spark)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    return plane.points


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_correlation(materialize(complete_holders(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(complete_holders(spark, data_dir), FEATURES, (1 / 3, 1 / 2, 2 / 3))


# ---------------------------------------------------------------- k-means


@dataclass
class Segmentation:
    """A fitted plane and k-means model with segments numbered by ascending mean purchases."""

    plane: Plane
    model: kmeans.KMeansModel
    mapping: list[int]

    def raw_cluster(self) -> Column:
        return self.model.assign(_xy())[0]

    def segment(self) -> Column:
        return kmeans.relabel(self.raw_cluster(), self.mapping)

    def sq_distance(self) -> Column:
        return self.model.assign(_xy())[1]

    def labelled(self) -> DataFrame:
        return self.plane.points.select(
            KEY, self.segment().cast("int").alias("segment"), "PURCHASES", "CREDIT_LIMIT", "BALANCE", *COORDS
        )


def segment_holders(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 0) -> Segmentation:
    plane = build_plane(card_summaries(spark, data_dir), keep=REPORT_COLUMNS)
    return segment_plane(plane, k, seed)


def segment_plane(plane: Plane, k: int = 3, seed: int = 0) -> Segmentation:
    return fit_models(plane, k=k, seed=seed).hard


@dataclass
class Models:
    """Models fitted together in shared passes over one plane."""

    hard: Segmentation | None = None
    soft: "SoftSegmentation | None" = None
    hard_refit: kmeans.KMeansModel | None = None
    soft_refit: gmm.GaussianMixture | None = None


def fit_models(
    plane: Plane, k: int = 3, seed: int = 0, hard: bool = True, soft: bool = False, refit: bool = False
) -> Models:
    """Fit k-means and/or the mixture on all points (and on the train split) in the same passes.

    Renumbering by mean purchases for every full-data model then takes one more pass.
    """
    pts = plane.points
    train = evaluate.is_train(KEY)
    all_starts = kmeans.start_points(pts, k, seed, COORDS)
    train_starts = kmeans.start_points(pts, k, seed, COORDS, where=train) if refit else []
    fits = {}
    if hard:
        fits["hard"] = kmeans.LloydFit(all_starts, COORDS)
        if refit:
            fits["hard_refit"] = kmeans.LloydFit(train_starts, COORDS, where=train)
    if soft:
        fits["soft"] = gmm.EMFit(all_starts, *COORDS)
        if refit:
            fits["soft_refit"] = gmm.EMFit(train_starts, *COORDS, where=train)
    fitting.run(pts, list(fits.values()))
    out = Models()
    labels = {}
    if hard:
        hm = fits["hard"].model()
        labels["hard"] = (hm.assign(_xy())[0], hm.k)
    if soft:
        sm = fits["soft"].model()
        labels["soft"] = (gmm.most_probable(sm.posteriors(*_xy())), sm.k)
    aggs = [
        F.avg(F.when(label == c, F.col("PURCHASES"))).alias(f"{name}{c}")
        for name, (label, kk) in labels.items()
        for c in range(kk)
    ]
    row = fitting.one_pass(pts, aggs)
    if hard:
        means = {c: row[f"hard{c}"] for c in range(hm.k)}
        out.hard = Segmentation(plane, hm, kmeans.renumbering(means, hm.k))
    if soft:
        means = {c: row[f"soft{c}"] for c in range(sm.k)}
        out.soft = SoftSegmentation(plane, sm, kmeans.renumbering(means, sm.k))
    if refit and hard:
        out.hard_refit = fits["hard_refit"].model()
    if refit and soft:
        out.soft_refit = fits["soft_refit"].model()
    return out


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 0) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    model = kmeans.fit(plane.points, k, seed, COORDS)
    stats = silhouette.StatsPass(model.centroids)
    fitting.run(plane.points, [stats], COORDS)
    return kmeans.centroid_table(spark, model, [c.n for c in stats.summaries()])


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    model = kmeans.fit(plane.points, 3, 0, COORDS)
    return kmeans.assign(plane.points, model, COORDS)


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    model = kmeans.fit(plane.points, 3, 0, COORDS)
    stats = silhouette.StatsPass(model.centroids)
    fitting.run(plane.points, [stats], COORDS)
    cl = stats.summaries()
    return spark.createDataFrame([(model.k, sum(c.n for c in cl), float(sum(c.cost for c in cl)))], "k INT, n BIGINT, cost DOUBLE")


def labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_holders(spark, data_dir).labelled()


def silhouette_k3(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    model = kmeans.fit(plane.points, 3, 0, COORDS)
    scored = silhouette.score(plane.points, {"k3": model.centroids}, COORDS)["k3"]
    return spark.createDataFrame([(3, scored.mean)], "k INT, silhouette DOUBLE")


def sweep_plane(plane: Plane, ks=SWEEP_KS, seed: int = 0) -> DataFrame:
    """Silhouette and cost for every k, sharing the fits and the scoring passes: one row per k."""
    spark = plane.points.sparkSession
    models = kmeans.fit_many(plane.points, [(k, seed) for k in ks], COORDS)
    scored = silhouette.score(plane.points, {k: models[(k, seed)].centroids for k in ks}, COORDS)
    rows = [(k, scored[k].mean, scored[k].cost) for k in ks]
    return spark.createDataFrame(rows, "k INT, silhouette DOUBLE, cost DOUBLE")


def sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_plane(build_plane(card_summaries(spark, data_dir), keep=()))


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep(spark, data_dir).select("k", "silhouette")


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep(spark, data_dir).select("k", "cost")


def choose_from_sweep(rows: list) -> dict[str, tuple[int | None, float | None]]:
    """Best k by silhouette (ties to smaller k) and by the largest second difference of cost."""
    by_k = {r["k"]: r for r in rows}
    sil = [(r["silhouette"], r["k"]) for r in rows if r["silhouette"] is not None]
    best_sil = max(sil, key=lambda t: (t[0], -t[1])) if sil else (None, None)
    elbow = []
    for k in sorted(by_k):
        if k - 1 in by_k and k + 1 in by_k:
            d2 = by_k[k - 1]["cost"] - 2 * by_k[k]["cost"] + by_k[k + 1]["cost"]
            elbow.append((d2, k))
    best_elbow = max(elbow, key=lambda t: (t[0], -t[1])) if elbow else (None, None)
    return {"silhouette": (best_sil[1], best_sil[0]), "elbow": (best_elbow[1], best_elbow[0])}


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    picks = choose_from_sweep(sweep(spark, data_dir).collect())
    rows = [(m, picks[m][0], picks[m][1]) for m in ("silhouette", "elbow")]
    return spark.createDataFrame(rows, "method STRING, k INT, score DOUBLE")


def choose_segment_count_frame(sweep_rows: list, spark: SparkSession) -> DataFrame:
    picks = choose_from_sweep(sweep_rows)
    rows = [
        (r["k"], r["silhouette"], r["cost"], r["k"] == picks["silhouette"][0], r["k"] == picks["elbow"][0])
        for r in sorted(sweep_rows, key=lambda r: r["k"])
    ]
    return spark.createDataFrame(
        rows, "k INT, silhouette DOUBLE, cost DOUBLE, best_by_silhouette BOOLEAN, best_by_elbow BOOLEAN"
    )


def silhouette_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segment_holders(spark, data_dir)
    scored = silhouette.score(seg.plane.points, {"k3": seg.model.centroids}, COORDS)["k3"]
    rows = []
    for raw, n in enumerate(scored.counts):
        if n:
            sums = scored.silhouette_sums  # None where one segment holds every point
            rows.append((seg.mapping[raw], n, None if sums is None else sums[raw] / n))
    return spark.createDataFrame(sorted(rows), "segment INT, holders BIGINT, mean_silhouette DOUBLE")


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """The squared-distance silhouette is linear in the points, so this is the exact value."""
    return silhouette_k3(spark, data_dir)


def farthest_holders(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    seg = segment_holders(spark, data_dir)
    scored = seg.plane.points.select(KEY, seg.segment().cast("int").alias("segment"), seg.sq_distance().alias("sq_distance"))
    return top_n_ranked(scored, n, [F.col("sq_distance").desc(), F.col(KEY).asc()], ["rank", KEY, "segment", "sq_distance"])


def top_n_ranked(df: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """Distributed top-n (each task keeps its own n best), then rank 1..n over those n rows."""
    first = df.orderBy(*order).limit(n)
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(*columns)


def kmeans_seed_stability(spark: SparkSession, data_dir: str, seeds=range(5), k: int = 3) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    models = kmeans.fit_many(plane.points, [(k, s) for s in seeds], COORDS)
    labels = [models[(k, s)].assign(_xy())[0] for s in seeds]
    cells = evaluate.crosstab(plane.points, labels)
    total = sum(cells.values())
    rows = []
    seeds = list(seeds)
    for a_i, a in enumerate(seeds):
        for b_i in range(a_i + 1, len(seeds)):
            b = seeds[b_i]
            ka, kb = models[(k, a)].k, models[(k, b)].k
            overlap = [[0] * ka for _ in range(kb)]
            for combo, n in cells.items():
                overlap[combo[b_i]][combo[a_i]] += n
            mapping = evaluate.best_matching(overlap)
            agree = sum(overlap[c][mapping[c]] for c in range(kb))
            rows.append((a, b, agree / total if total else None))
    return spark.createDataFrame(rows, "seed_a INT, seed_b INT, agree_share DOUBLE")


# ---------------------------------------------------------------- Gaussian mixture


@dataclass
class SoftSegmentation:
    plane: Plane
    model: gmm.GaussianMixture
    mapping: list[int]

    def posteriors(self) -> list[Column]:
        return self.model.posteriors(*_xy())

    def component(self) -> Column:
        return gmm.most_probable(self.posteriors())

    def segment(self) -> Column:
        return kmeans.relabel(self.component(), self.mapping)

    def renumbered_posteriors(self) -> list[Column]:
        post = self.posteriors()
        inverse = [0] * len(self.mapping)
        for old, new in enumerate(self.mapping):
            inverse[new] = old
        return [post[inverse[j]] for j in range(len(post))]


def soft_segment_plane(plane: Plane, k: int = 3, seed: int = 0) -> SoftSegmentation:
    return fit_models(plane, k=k, seed=seed, hard=False, soft=True).soft


def gmm_fit(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 0) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    return gmm.fit(plane.points, k, seed).table(spark)


def gmm_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    return gmm.assign(plane.points, gmm.fit(plane.points, 3, 0))


def soft_segments(plane: Plane) -> tuple[SoftSegmentation, DataFrame]:
    soft = soft_segment_plane(plane)
    post = soft.renumbered_posteriors()
    out = plane.points.select(
        KEY, soft.segment().cast("int").alias("segment"), *[p.alias(f"p{i}") for i, p in enumerate(post)]
    )
    return soft, out


def kmeans_gmm_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=REPORT_COLUMNS)
    models = fit_models(plane, hard=True, soft=True)
    hard, soft = models.hard, models.soft
    counts = plane.points.groupBy(
        hard.segment().cast("int").alias("kmeans_segment"), soft.segment().cast("int").alias("gmm_segment")
    ).agg(F.count(F.lit(1)).alias("holders"))
    return counts.select(
        "kmeans_segment", "gmm_segment", "holders", (F.col("holders") / F.lit(plane.moments.n)).alias("share")
    )


# ---------------------------------------------------------------- holdout


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.train_test_split(complete_holders(spark, data_dir))


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_accounts(spark, data_dir)
    return labelled.select(KEY, "segment", evaluate.binarize(F.col("segment")).alias("class"))


@dataclass
class Holdout:
    cells: dict
    mapping: list[int]
    overlap: list[list[int]]
    counts: dict[str, int]


def holdout(models: Models, which: str, align: bool = True) -> Holdout:
    """Cross-tabulate (split, refit cluster, full-data segment), align on train, count on test.

    ``align=False`` compares raw refit numbers with segment numbers instead, as a
    comparison that assumes two independent fits number their clusters alike.
    """
    if which == "kmeans":
        seg, refit = models.hard, models.hard_refit
        refit_label, k_full = refit.assign(_xy())[0], seg.model.k
    else:
        seg, refit = models.soft, models.soft_refit
        refit_label, k_full = gmm.most_probable(refit.posteriors(*_xy())), seg.model.k
    split = F.when(evaluate.is_train(KEY), "train").otherwise("test")
    cells = evaluate.crosstab(seg.plane.points, [split, refit_label, seg.segment()])
    overlap = evaluate.train_overlap(cells, refit.k, k_full)
    mapping = evaluate.best_matching(overlap) if align else list(range(refit.k))
    return Holdout(cells, mapping, overlap, evaluate.confusion_counts(cells, mapping))


def both_holdouts(models: Models) -> tuple[Holdout, Holdout]:
    """K-means and mixture holdouts from one cross-tabulation of all five labels."""
    pts = models.hard.plane.points
    split = F.when(evaluate.is_train(KEY), "train").otherwise("test")
    labels = [
        split,
        models.hard_refit.assign(_xy())[0],
        models.hard.segment(),
        gmm.most_probable(models.soft_refit.posteriors(*_xy())),
        models.soft.segment(),
    ]
    cells = evaluate.crosstab(pts, labels)
    out = []
    for refit_i, seg_i, refit, full in ((1, 2, models.hard_refit, models.hard.model), (3, 4, models.soft_refit, models.soft.model)):
        sub: dict[tuple, int] = {}
        for combo, n in cells.items():
            key = (combo[0], combo[refit_i], combo[seg_i])
            sub[key] = sub.get(key, 0) + n
        overlap = evaluate.train_overlap(sub, refit.k, full.k)
        mapping = evaluate.best_matching(overlap)
        out.append(Holdout(sub, mapping, overlap, evaluate.confusion_counts(sub, mapping)))
    return out[0], out[1]


def _kmeans_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    plane = build_plane(card_summaries(spark, data_dir), keep=REPORT_COLUMNS)
    return holdout(fit_models(plane, refit=True), "kmeans")


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _kmeans_holdout(spark, data_dir)
    rows = [(c, s, h.overlap[c][s]) for c, s in enumerate(h.mapping)]
    return spark.createDataFrame(rows, "refit_cluster INT, segment INT, overlap BIGINT")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _kmeans_holdout(spark, data_dir)
    return evaluate.confusion_frame(spark, h.counts)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.metrics(confusion_matrix(spark, data_dir))


def kmeans_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _kmeans_holdout(spark, data_dir)
    return evaluate.holdout_row(spark, "kmeans", h.counts)


def gmm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=REPORT_COLUMNS)
    h = holdout(fit_models(plane, hard=False, soft=True, refit=True), "gmm")
    return evaluate.holdout_row(spark, "gmm", h.counts)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=REPORT_COLUMNS)
    hk, hg = both_holdouts(fit_models(plane, hard=True, soft=True, refit=True))
    results = evaluate.holdout_row(spark, "kmeans", hk.counts).unionByName(evaluate.holdout_row(spark, "gmm", hg.counts))
    return evaluate.compare_models(results)


# ---------------------------------------------------------------- segment reports


def top_spending(labelled: DataFrame) -> DataFrame:
    per = labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("holders"),
        F.avg("PURCHASES").alias("avg_purchases"),
        F.sum("PURCHASES").alias("total_purchases"),
    )
    # At most k rows after the aggregate, so a global window is cheap here.
    return per.withColumn("spend_rank", F.rank().over(Window.orderBy(F.col("avg_purchases").desc())).cast("int"))


def top_spending_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_spending(labelled_accounts(spark, data_dir))


def high_low_cuts(seg: Segmentation, high: str, low: str = "PURCHASES", cuts=(1 / 3, 2 / 3)) -> tuple[float, float]:
    n = seg.plane.moments.n
    q = exact_quantiles(seg.plane.points, [high, low], [cuts[1], cuts[0]], counts={high: n, low: n})
    return q[(high, cuts[1])], q[(low, cuts[0])]


def high_low_filter(labelled: DataFrame, high: str, low: str, hi_cut, lo_cut) -> DataFrame:
    if hi_cut is None or lo_cut is None:
        return labelled.where(F.lit(False)).select(KEY, "segment", high, low)
    return labelled.where((F.col(high) >= F.lit(hi_cut)) & (F.col(low) <= F.lit(lo_cut))).select(KEY, "segment", high, low)


def high_limit_low_spend(spark: SparkSession, data_dir: str, cuts=(1 / 3, 2 / 3)) -> DataFrame:
    seg = segment_holders(spark, data_dir)
    hi, lo = high_low_cuts(seg, "CREDIT_LIMIT", "PURCHASES", cuts)
    return high_low_filter(seg.labelled(), "CREDIT_LIMIT", "PURCHASES", hi, lo)


def high_balance_low_spend(spark: SparkSession, data_dir: str, cuts=(1 / 3, 2 / 3)) -> DataFrame:
    seg = segment_holders(spark, data_dir)
    hi, lo = high_low_cuts(seg, "BALANCE", "PURCHASES", cuts)
    return high_low_filter(seg.labelled(), "BALANCE", "PURCHASES", hi, lo)


def approx_high_limit_low_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segment_holders(spark, data_dir)
    q = approx_cut_points(seg.plane.points, [("CREDIT_LIMIT", 2 / 3), ("PURCHASES", 1 / 3)])
    return high_low_filter(seg.labelled(), "CREDIT_LIMIT", "PURCHASES", q[("CREDIT_LIMIT", 2 / 3)], q[("PURCHASES", 1 / 3)])


def segment_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    labelled = labelled_accounts(spark, data_dir)
    cols = ("CREDIT_LIMIT", "BALANCE", "PURCHASES")
    rng = labelled.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()

    def bin_of(c: str) -> Column:
        lo, hi = rng[f"lo_{c}"], rng[f"hi_{c}"]
        if lo is None or hi == lo:
            return F.lit(0)
        raw = F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo)).cast("int")
        return F.least(raw, F.lit(bins - 1))

    pairs = F.array(
        F.struct(F.lit("CREDIT_LIMIT").alias("x_col"), bin_of("CREDIT_LIMIT").alias("x_bin")),
        F.struct(F.lit("BALANCE").alias("x_col"), bin_of("BALANCE").alias("x_bin")),
    )
    long = labelled.select("segment", bin_of("PURCHASES").alias("y_bin"), F.inline(pairs))
    return long.groupBy("x_col", "segment", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segment_holders(spark, data_dir)
    complete = seg.plane.complete
    pts = project(complete, seg.plane.scaler, seg.plane.components, FEATURES)
    n = seg.plane.moments.n
    q = exact_quantiles(pts, FEATURES, (1 / 3, 2 / 3), counts={f: n for f in FEATURES})
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(FEATURES):
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"a{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    per = pts.groupBy(seg.segment().cast("int").alias("segment")).agg(*aggs)

    def tier(i: int, f: str) -> Column:
        lo, hi = q[(f, 1 / 3)], q[(f, 2 / 3)]
        m = F.col(f"a{i}")
        return F.when(m <= F.lit(lo), "low").when(m >= F.lit(hi), "high").otherwise("medium")

    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
                tier(i, f).alias("tier"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    return per.select("segment", "n", F.inline(entries)).select("segment", "feature", "n", "mean", "min", "max", "tier")


def segment_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segment_holders(spark, data_dir)
    n = seg.plane.moments.n
    q = exact_quantiles(
        seg.plane.points,
        ["CREDIT_LIMIT", "BALANCE", "PURCHASES"],
        [1 / 3, 2 / 3],
        counts={"CREDIT_LIMIT": n, "BALANCE": n, "PURCHASES": n},
    )
    labelled = seg.labelled()
    low = F.col("PURCHASES") <= F.lit(q[("PURCHASES", 1 / 3)])
    lim = (F.col("CREDIT_LIMIT") >= F.lit(q[("CREDIT_LIMIT", 2 / 3)])) & low
    bal = (F.col("BALANCE") >= F.lit(q[("BALANCE", 2 / 3)])) & low
    per = labelled.groupBy("segment").agg(
        F.avg("PURCHASES").alias("avg_purchases"),
        F.count_if(lim).alias("lim"),
        F.count_if(bal).alias("bal"),
        F.count_if(lim & bal).alias("both"),
        F.count(F.lit(1)).alias("holders"),
    )
    # Second level over at most k rows: the top segment is the highest mean, lowest number on ties.
    order = F.struct(F.col("avg_purchases"), -F.col("segment"))
    return per.agg(
        F.max_by("segment", order).alias("top_segment"),
        F.max_by("avg_purchases", order).alias("top_avg_purchases"),
        F.coalesce(F.sum("lim"), F.lit(0)).cast("bigint").alias("limit_unused"),
        F.coalesce(F.sum("bal"), F.lit(0)).cast("bigint").alias("balance_unused"),
        F.coalesce(F.sum("both"), F.lit(0)).cast("bigint").alias("both_unused"),
        F.coalesce(F.sum("holders"), F.lit(0)).cast("bigint").alias("complete_holders"),
    )


# ---------------------------------------------------------------- Spark ML estimators


def sparkml_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    return sparkml.kmeans_segments(plane.points)


def sparkml_gmm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    return sparkml.gmm_segments(plane.points)


# ---------------------------------------------------------------- what separates the segments


def segment_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and feature: how far the segment mean sits from the population, in standard deviations.

    ``z = (segment mean - population mean) / population std`` (null for a constant
    feature); ``rank`` orders a segment's features by |z|, largest first. One grouped
    aggregate over the complete holders; the population moments are the scaler's.
    """
    seg = segment_holders(spark, data_dir)
    plane = seg.plane
    rows = project(plane.complete, plane.scaler, plane.components, FEATURES)
    per = rows.groupBy(seg.segment().cast("int").alias("segment")).agg(
        F.count(F.lit(1)).alias("holders"), *[F.avg(F.col(f).cast("double")).alias(f"a{i}") for i, f in enumerate(FEATURES)]
    )

    def z(i: int) -> Column:
        mean, std = plane.moments.means[i], plane.scaler.stds[i]
        if mean is None or not std:
            return F.lit(None).cast("double")
        return (F.col(f"a{i}") - F.lit(mean)) / F.lit(std)

    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"a{i}").alias("segment_mean"),
                F.lit(plane.moments.means[i]).cast("double").alias("population_mean"),
                z(i).alias("z"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    long = per.select("segment", "holders", F.inline(entries))
    # k segments x 17 features after the aggregate: each window partition holds 17 rows.
    order = Window.partitionBy("segment").orderBy(F.abs(F.col("z")).desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "segment", "feature", "holders", "segment_mean", "population_mean", "z", "rank"
    )


def kmeans_best_of_seeds(spark: SparkSession, data_dir: str, k: int = 3, seeds=range(5)) -> DataFrame:
    """K-means from several seeded starts, fitted in the same passes; the lowest cost is chosen.

    One row per seed: its cost, rounds run, and ``chosen`` for the lowest cost (ties to
    the smaller seed). A single md5-seeded start can stop in a local optimum when two
    starts fall in one group; comparing a few seeds costs no extra rounds.
    """
    plane = build_plane(card_summaries(spark, data_dir), keep=())
    seeds = list(seeds)
    fits = kmeans.fit_many(plane.points, [(k, s) for s in seeds], COORDS)
    scored = silhouette.score(plane.points, {s: fits[(k, s)].centroids for s in seeds}, COORDS)
    best = min(seeds, key=lambda s: (scored[s].cost, s))
    rows = [(s, k, scored[s].cost, scored[s].mean, fits[(k, s)].rounds, s == best) for s in seeds]
    return spark.createDataFrame(rows, "seed INT, k INT, cost DOUBLE, silhouette DOUBLE, rounds INT, chosen BOOLEAN")
