"""Scoring the holder extract as a stream with a saved model.

Per-holder state lives in Spark's state store: the stream is aggregated by holder
into the greatest and least row at the latest delivery time (the same mergeable
state ``summaries.latest_per_key`` builds in batch), in update mode, so each
micro-batch hands over only the holders whose state changed and the state itself
is checkpointed with the query. The sink upserts those holders into the segment
table (a holder whose latest row is incomplete or ambiguous is removed) and
updates the per-segment counts from the batch's changes alone.

Both outputs are published with the micro-batch id as version: a batch replayed
after a restart finds its versions and is skipped, so nothing is lost or counted
twice. Identical repeats never change a holder's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.functions.columns import same_values
from cardseg.operators.scoring import SegmentModel
from cardseg.plans.tables import PublishedTable
from cardseg.sources.schemas import CARD_SUMMARIES

TS = "extract_ts"


def holder_state(df: DataFrame) -> DataFrame:
    """Per holder: ``hi`` (greatest row at the latest time) and ``lo`` (least row there)."""
    others = [c for c in df.columns if c not in (KEY, TS)]
    return df.groupBy(KEY).agg(
        F.max(F.struct(F.col(TS).alias("_ts"), *others)).alias("hi"),
        F.min(F.struct((-F.unix_micros(F.col(TS))).alias("_ts"), *others)).alias("lo"),
    )


def segments_from_state(state: DataFrame, model: SegmentModel, columns: list[str]) -> DataFrame:
    """Segment and delivery time of holders whose latest row is unambiguous and complete."""
    others = [c for c in columns if c not in (KEY, TS)]
    unique = same_values(F.col("hi"), F.col("lo"), others)
    rows = state.where(unique).select(KEY, *[F.col(f"hi.{c}").alias(c) for c in others], F.col("hi._ts").alias(TS))
    return model.score(rows).select(KEY, "segment", TS)


class SegmentUpserter:
    """The foreachBatch sink: upsert changed holders, then update the counts, once per batch id."""

    def __init__(self, spark: SparkSession, model: SegmentModel, out_root: str, columns: list[str]):
        self.model = model
        self.columns = columns
        self.segments = PublishedTable(spark, f"{out_root}/segments")
        self.counts = PublishedTable(spark, f"{out_root}/segment_counts")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        version = f"b{batch_id:012d}"
        spark = changed.sparkSession
        before = self.segments.latest_before(version)
        old = spark.read.parquet(before[1]) if before else None
        scored = segments_from_state(changed, self.model, self.columns)
        if not self.segments.has_version(version):
            kept = old.join(changed.select(KEY), on=KEY, how="left_anti") if old is not None else None
            self.segments.publish(scored if kept is None else kept.unionByName(scored), version)
        if self.counts.has_version(version):
            return
        delta = scored.select("segment", F.lit(1).alias("d"))
        if old is not None:
            leaving = old.join(changed.select(KEY), on=KEY, how="left_semi").select("segment", F.lit(-1).alias("d"))
            delta = delta.unionByName(leaving)
        prior = self.counts.latest_before(version)
        if prior is not None:
            delta = delta.unionByName(spark.read.parquet(prior[1]).select("segment", F.col("holders").alias("d")))
        counts = delta.groupBy("segment").agg(F.sum("d").cast("bigint").alias("holders"))
        self.counts.publish(counts.where(F.col("holders") > 0), version)


def score_stream(
    spark: SparkSession,
    source: str,
    model: SegmentModel,
    out_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    pattern: str = "*.parquet",
) -> SegmentUpserter:
    """Stream the files in folder ``source`` matching ``pattern`` (all available, then stop).

    Restartable from ``checkpoint``, which holds the source offsets and the per-holder state.
    """
    stream = (
        spark.readStream.schema(CARD_SUMMARIES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", pattern)
        .parquet(source)
    )
    sink = SegmentUpserter(spark, model, out_root, CARD_SUMMARIES.fieldNames())
    query = (
        holder_state(stream)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink
