"""Watching a saved segment model: is it accurate, do segments move, and is it time to refit?

Month-end snapshots are scored with the model that ``jobs.saved_model`` keeps for a data
folder. It is loaded, never refitted, so a change in the results is a change in the holders.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg import FEATURES, KEY
from cardseg.functions.columns import before
from cardseg.operators import drift, evaluate, kmeans, prediction, summaries
from cardseg.operators.plane import build_plane, fit_plane, project
from cardseg.operators.scoring import SegmentModel
from cardseg.plans import segments
from cardseg.plans.jobs import MODEL_CUTOFF, saved_model
from cardseg.plans.tables import PublishedTable
from cardseg.session import materialize, shared_dir
from cardseg.sources import tables

log = logging.getLogger(__name__)

MOVED_SCHEMA = "CUST_ID STRING, old_segment INT, new_segment INT, changed BOOLEAN"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "summary_snapshots")


def segment_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders per segment at each month end, under the saved model."""
    return drift.segment_shares(drift.complete_snapshots(_snapshots(spark, data_dir)), saved_model(spark, data_dir))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder's segment over time, as periods; published as a table."""
    complete = drift.complete_snapshots(_snapshots(spark, data_dir))
    scored = materialize(saved_model(spark, data_dir).score(complete, keep=(drift.DATE,)).select(KEY, drift.DATE, "segment"))
    history = PublishedTable(spark, f"{shared_dir(spark)}/cardseg/tables/segment_history")
    return spark.read.parquet(history.publish(drift.segment_periods(scored)))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature is, at each month end, from the holders that the saved model was fitted on."""
    early = tables.card_summaries(spark, data_dir).where(before("extract_ts", MODEL_CUTOFF))
    baseline = materialize(summaries.drop_incomplete(summaries.current_summaries(early)))
    months = materialize(drift.complete_snapshots(_snapshots(spark, data_dir)).select(drift.DATE, *FEATURES))
    return drift.feature_drift(baseline, months)


def refit_on(complete: DataFrame, old: SegmentModel, seed: int = 0) -> tuple[SegmentModel | None, DataFrame]:
    """A successor of ``old`` fitted on complete holders, and each holder's segment before and after.

    The new clusters take the old segments' numbers so that as few holders as possible change.
    Without holders there is no successor.
    """
    complete = materialize(complete.select(KEY, *FEATURES))
    _, scaler, components = fit_plane(complete)
    points = materialize(project(complete, scaler, components, keep=FEATURES))
    k = len(old.centroids)
    fitted = kmeans.fit(points, k, seed, segments.COORDS)
    if not fitted.k:
        return None, complete.sparkSession.createDataFrame([], MOVED_SCHEMA)
    cluster = fitted.assign([F.col(c) for c in segments.COORDS])[0].cast("int")
    both = old.score(points.withColumn("cluster", cluster), keep=("cluster",))
    both = materialize(both.select(KEY, F.col("segment").alias("old_segment"), "cluster"))
    overlap = [[0] * k for _ in range(fitted.k)]
    for (new, segment), n in evaluate.crosstab(both, [F.col("cluster"), F.col("old_segment")]).items():
        overlap[new][segment] = n
    mapping = evaluate.best_matching(overlap)
    new_segment = kmeans.relabel(F.col("cluster"), mapping).cast("int")
    moved = both.select(KEY, "old_segment", new_segment.alias("new_segment"))
    model = SegmentModel.from_fit(scaler, components, fitted, mapping, k)
    return model, moved.withColumn("changed", F.col("old_segment") != F.col("new_segment"))


def refit_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved model on the latest month end, save its successor, and show who changes segment."""
    snapshots = _snapshots(spark, data_dir)
    latest = snapshots.agg(F.max(drift.DATE)).first()[0]
    held = drift.complete_snapshots(snapshots.where(F.col(drift.DATE) == F.lit(latest)))
    model, moved = refit_on(held, saved_model(spark, data_dir))
    if model is not None:
        PublishedTable(spark, f"{shared_dir(spark)}/cardseg/tables/refitted_model").publish(model.to_frame(spark))
    return moved


def reviewed_groups(reviews: DataFrame) -> DataFrame:
    """(cust_id, known_group): low, medium or high, as the holder's latest review says.

    A holder whose latest review says anything else has no group, whatever earlier ones say.
    """
    latest = reviews.groupBy("cust_id").agg(F.max(F.struct("reviewed_ts", "review_id", "spend_group")).alias("r"))
    known = latest.select("cust_id", F.lower(F.trim("r.spend_group")).alias("known_group"))
    return known.where(F.col("known_group").isin(*prediction.SPEND_GROUPS))


def spend_classes(reviews: DataFrame) -> DataFrame:
    """(cust_id, label): 0 where the latest review says low, 1 where it says medium or high."""
    return reviewed_groups(reviews).select("cust_id", F.when(F.col("known_group") == "low", 0).otherwise(1).alias("label"))


def predict_spend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spending group of every complete holder, learned from the reviewed ones; logs its accuracy on the test split."""
    holders = summaries.drop_incomplete(summaries.current_summaries(tables.card_summaries(spark, data_dir)))
    known = reviewed_groups(tables.read_table(spark, data_dir, "holder_reviews")).withColumnRenamed("cust_id", "_reviewed")
    split = F.when(evaluate.is_train(), "train").otherwise("test")
    both = holders.select(KEY, split.alias("split"), *FEATURES).join(known, F.col(KEY) == F.col("_reviewed"), "left")
    predicted = prediction.predict_spend_groups(materialize(both.drop("_reviewed")))
    out = materialize(predicted.select(KEY, "split", "known_group", "predicted_group"))
    right = F.avg((F.col("known_group") == F.col("predicted_group")).cast("double"))
    tested = out.where((F.col("split") == "test") & F.col("known_group").isNotNull()).agg(F.count("*"), right).first()
    log.info("spending groups: %s reviewed test holders, share predicted right: %s", *tested)
    return out


def segment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model tells low spenders from others, by groups that account managers assigned."""
    plane = build_plane(tables.card_summaries(spark, data_dir), keep=segments.REPORT_COLUMNS)
    fitted = segments.fit_models(plane, hard=True, soft=True)
    reviewed = spend_classes(tables.read_table(spark, data_dir, "holder_reviews"))
    both = plane.points.select(
        F.col(KEY).alias("cust_id"),
        evaluate.binarize(fitted.hard.segment()).alias("kmeans"),
        evaluate.binarize(fitted.soft.segment()).alias("gmm"),
    ).join(reviewed, "cust_id")
    cells = evaluate.crosstab(both, [F.col("label"), F.col("kmeans"), F.col("gmm")])
    rows = []
    for i, model in enumerate(("kmeans", "gmm"), 1):
        count = lambda label, predicted: sum(n for cell, n in cells.items() if (cell[0], cell[i]) == (label, predicted))
        rows.append((model, sum(cells.values()), count(1, 1), count(0, 0), count(0, 1), count(1, 0)))
    counted = spark.createDataFrame(rows, "model STRING, holders LONG, tp LONG, tn LONG, fp LONG, fn LONG")
    return counted.select("*", *evaluate.metric_columns(*[F.col(c) for c in ("tp", "tn", "fp", "fn")]))
