"""End-to-end segmentation jobs that maintain tables.

``segment_holders_kmeans`` is the main job: read the extract, clean, scale, reduce,
segment and publish the segment table and the model. ``score_new_summaries``
scores late and corrected deliveries with a saved model and merges them into the
segment table, latest delivery winning. Tables are published under the shared
folder (``tables.PublishedTable``): a new version per run, never an in-place
overwrite.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.functions.columns import before
from cardseg.operators import summaries
from cardseg.operators.plane import build_plane
from cardseg.operators.scoring import SegmentModel
from cardseg.plans import segments
from cardseg.plans.tables import PublishedTable, append_rows
from cardseg.session import shared_dir
from cardseg.sources import tables

log = logging.getLogger(__name__)

# Deliveries up to this time train the saved model; later ones are scored with it.
MODEL_CUTOFF = dt.datetime(2027, 1, 3, tzinfo=dt.timezone.utc)


def _table(spark: SparkSession, name: str) -> PublishedTable:
    return PublishedTable(spark, f"{shared_dir(spark)}/cardseg/tables/{name}")


def segment_holders_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment every complete holder with k-means and publish the segment table and the model."""
    raw = tables.card_summaries(spark, data_dir)
    plane = build_plane(raw, keep=segments.REPORT_COLUMNS)
    counts = plane.row_counts().first()
    log.info("extract rows: total %s, current %s, complete %s", counts["total"], counts["current"], counts["complete"])
    _table(spark, "segment_runs").publish(spark.createDataFrame([counts.asDict()]))
    seg = segments.segment_plane(plane)
    model = SegmentModel.from_fit(seg.plane.scaler, seg.plane.components, seg.model, seg.mapping)
    _table(spark, "segment_model").publish(model.to_frame(spark))
    out = seg.plane.points.select(
        KEY, seg.segment().cast("int").alias("segment"), "pc1", "pc2", seg.sq_distance().alias("sq_distance"), "extract_ts"
    )
    return spark.read.parquet(_table(spark, "segments_kmeans").publish(out))


def segment_holders_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft segment membership for every complete holder; publishes the table and the mixture."""
    plane = build_plane(tables.card_summaries(spark, data_dir), keep=segments.REPORT_COLUMNS)
    soft, out = segments.soft_segments(plane)
    params = soft.model.table(spark).withColumn(
        "segment", F.element_at(F.array(*[F.lit(m) for m in soft.mapping]), F.col("component") + 1)
    )
    _table(spark, "segment_mixture").publish(params)
    return spark.read.parquet(_table(spark, "segments_gmm").publish(out))


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 2..9 once, score each by silhouette and cost, flag both picks; published as a table."""
    sweep = segments.sweep(spark, data_dir).collect()
    frame = segments.choose_segment_count_frame(sweep, spark)
    return spark.read.parquet(_table(spark, "segment_count_sweep").publish(frame))


def kmeans_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-means holdout from the extract to the metrics row, appended to a results table."""
    row = segments.kmeans_holdout(spark, data_dir)
    stamped = row.withColumn("run_ts", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
    append_rows(stamped, f"{shared_dir(spark)}/cardseg/tables/holdout_results")
    return row


# ------------------------------------------------------------ saved model, late deliveries


def fit_saved_model(
    spark: SparkSession, raw: DataFrame, cutoff: dt.datetime = MODEL_CUTOFF, name: str = "saved_model"
) -> DataFrame:
    """Fit on each holder's current row among deliveries before ``cutoff``; the published parameters."""
    early = raw.where(before("extract_ts", cutoff))
    seg = segments.segment_plane(build_plane(early, keep=("PURCHASES",)))
    model = SegmentModel.from_fit(seg.plane.scaler, seg.plane.components, seg.model, seg.mapping)
    return spark.read.parquet(_table(spark, name).publish(model.to_frame(spark)))


def load_model(saved: DataFrame) -> SegmentModel:
    return SegmentModel.from_frame(saved)


def saved_model(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> SegmentModel:
    """The model saved for this data folder, its extract as it is now, and the cutoff; fitted only if there is none yet."""
    state = tables.table_state(spark, data_dir, "card_summaries")
    key = hashlib.sha256(f"{data_dir.rstrip('/')}|{state}|{cutoff.isoformat()}".encode()).hexdigest()[:16]
    name = f"saved_model_{key}"
    saved = _table(spark, name).read()
    if saved is None:
        saved = fit_saved_model(spark, tables.card_summaries(spark, data_dir), cutoff, name)
    return load_model(saved)


def upsert_latest(table: DataFrame, updates: DataFrame, model: SegmentModel) -> DataFrame:
    """Merge per-holder latest rows into a segment table keyed by CUST_ID.

    ``updates`` carries ``row`` (the holder's latest delivery) and ``unique``. A
    holder with an unambiguous complete latest row gets its new segment; one whose
    latest row is incomplete or ambiguous is removed; others keep their row.
    """
    fresh = updates.where(F.col("unique")).select(KEY, "row.*")
    scored = model.score(fresh).select(KEY, "segment", "extract_ts")
    kept = table.join(updates.select(KEY), on=KEY, how="left_anti")
    return kept.unionByName(scored)


def score_new_summaries(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    raw = tables.card_summaries(spark, data_dir)
    model = saved_model(spark, data_dir, cutoff)
    early = summaries.current_summaries(raw.where(before("extract_ts", cutoff)))
    seg_table = _table(spark, "segments_scored")
    scored = spark.read.parquet(seg_table.publish(model.score(early).select(KEY, "segment", "extract_ts")))
    late = summaries.latest_per_key(raw.where(~before("extract_ts", cutoff)), KEY, "extract_ts")
    merged = upsert_latest(scored, late, model)
    return spark.read.parquet(seg_table.publish(merged))


def segment_migration(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Holders per (segment at the first delivery, segment now), under one saved model."""
    raw = tables.card_summaries(spark, data_dir)
    model = saved_model(spark, data_dir, cutoff)
    early = summaries.current_summaries(raw.where(before("extract_ts", cutoff)))
    first = model.score(early).select(KEY, F.col("segment").alias("from_segment"))
    late = summaries.latest_per_key(raw.where(~before("extract_ts", cutoff)), KEY, "extract_ts")
    now = upsert_latest(model.score(early).select(KEY, "segment", "extract_ts"), late, model)
    return (
        first.join(now.select(KEY, F.col("segment").alias("to_segment")), on=KEY, how="inner")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("holders"))
    )
