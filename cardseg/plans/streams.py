"""Streaming queries over a data folder.

Each run streams the delivered table from the folder with ``availableNow`` (read
everything there, then stop), into fresh checkpoint and output folders under the
shared folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardseg.plans.jobs import saved_model
from cardseg.session import new_run_dir
from cardseg.sources import tables
from cardseg.streaming import summaries as summary_stream
from cardseg.streaming import txns as txn_stream

# Each micro-batch publishes a version of the result, so it takes many files at once.
FILES_PER_BATCH = 256

# Reference SQL (DuckDB, time zone UTC): the daily spend table once the whole feed has streamed.
STREAM_DAILY_SPEND_SQL = """
SELECT cust_id, CAST(txn_ts AS DATE) AS day, sum(amount) AS spend, count(*) AS txns
FROM (SELECT DISTINCT txn_id, cust_id, txn_ts, amount FROM card_txns
      WHERE lower(trim(kind)) IN ('purchase', 'installment_purchase') AND amount IS NOT NULL)
GROUP BY ALL
"""


def _scored(spark: SparkSession, data_dir: str) -> summary_stream.SummaryScorer:
    model = saved_model(spark, data_dir)
    run = new_run_dir(spark, "summary_stream")
    source, pattern = tables.stream_source(spark, data_dir, "card_summaries")
    return summary_stream.score_stream(
        spark, source, model, f"{run}/out", f"{run}/checkpoint", files_per_batch=FILES_PER_BATCH, pattern=pattern
    )


def stream_score_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).segments.read()


def stream_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).counts.read()


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "daily_spend_stream")
    source, pattern = tables.stream_source(spark, data_dir, "card_txns")
    table = txn_stream.daily_spend_stream(
        spark, source, f"{run}/daily_spend", f"{run}/checkpoint", files_per_batch=FILES_PER_BATCH, pattern=pattern
    )
    return table.read()


def stream_weekly_spend_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "weekly_spend_stream")
    source, pattern = tables.stream_source(spark, data_dir, "card_txns")
    out = txn_stream.weekly_spend_stream(
        spark, source, f"{run}/weekly_spend", f"{run}/checkpoint", files_per_batch=FILES_PER_BATCH, pattern=pattern
    )
    return spark.read.parquet(out)
