"""Streaming the transaction feed.

``daily_spend_stream`` keeps daily purchase spend per holder. Repeated txn_ids are
removed by Spark's streaming de-duplication, and the per-(holder, day) totals are a
streaming aggregation in update mode; both states live in the query checkpoint, so
a copy arriving in a later micro-batch or after a restart is still recognised and
late rows simply update their day. Each micro-batch hands over only the days whose
totals changed; the sink replaces those rows in the daily table (an anti-join
against the batch's keys) and publishes the result
with the batch id as version, so a replayed batch is skipped.

``weekly_spend_stream`` is the bounded-lateness variant: weekly windows on use
time with a watermark; a week is emitted once the watermark passes its end and
rows arriving later than the limit are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg.functions.columns import SPEND_KINDS, normalised_kind, utc_day
from cardseg.plans.tables import PublishedTable
from cardseg.sources.schemas import CARD_TXNS


def spend_feed(stream: DataFrame) -> DataFrame:
    kind = normalised_kind("kind")
    return stream.where(kind.isin(*SPEND_KINDS) & F.col("amount").isNotNull()).select(
        "txn_id", "cust_id", "txn_ts", "amount"
    )


class DailySpendSink:
    def __init__(self, spark: SparkSession, out_root: str):
        self.table = PublishedTable(spark, out_root)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        version = f"b{batch_id:012d}"
        if self.table.has_version(version):
            return
        changed = changed.persist()
        before = self.table.latest_before(version)
        if before is None:
            merged = changed
        else:
            keys = changed.select("cust_id", "day")
            kept = changed.sparkSession.read.parquet(before[1]).join(keys, on=["cust_id", "day"], how="left_anti")
            merged = kept.unionByName(changed)
        self.table.publish(merged.select("cust_id", "day", "spend", F.col("txns").cast("bigint").alias("txns")), version)
        changed.unpersist()


def daily_spend_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, files_per_batch: int = 1, pattern: str = "*.parquet"
) -> PublishedTable:
    stream = spark.readStream.schema(CARD_TXNS).option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", pattern).parquet(source)
    totals = (
        spend_feed(stream)
        .dropDuplicates(["txn_id"])
        .groupBy("cust_id", utc_day("txn_ts").alias("day"))
        .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("txns"))
    )
    sink = DailySpendSink(spark, out_root)
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.table


def weekly_spend_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    lateness: str = "14 days",
    files_per_batch: int = 1,
    pattern: str = "*.parquet",
) -> str:
    """Weekly spend per holder (weeks start on Monday, UTC), emitted once each week closes."""
    stream = spark.readStream.schema(CARD_TXNS).option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", pattern).parquet(source)
    rows = spend_feed(stream).withWatermark("txn_ts", lateness).dropDuplicatesWithinWatermark(["txn_id"])
    weekly = rows.groupBy("cust_id", F.window("txn_ts", "7 days", "7 days", "4 days").alias("week")).agg(
        F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("txns")
    )
    out = weekly.select(
        "cust_id",
        F.col("week.start").alias("week_start"),
        F.col("week.end").alias("week_end"),
        "spend",
        "txns",
    )
    query = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_root)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out_root
