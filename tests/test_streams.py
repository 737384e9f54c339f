"""Streaming jobs: restart from the checkpoint without losing or doubling rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.plans import jobs
from cardseg.sources.tables import card_summaries, card_txns
from cardseg.streaming import summaries as summary_stream
from cardseg.streaming import txns as txn_stream


def _write_parts(df, folder, cuts, column):
    """Write ``df`` as one file per time slice, named so the slices sort in time order."""
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(column) >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col(column) < F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/slice{i:02d}")


def test_summary_stream_restart_equals_batch(spark, sf001):
    raw = card_summaries(spark, sf001)
    model = jobs.load_model(jobs.fit_saved_model(spark, raw))
    run = tempfile.mkdtemp(prefix="summary-stream-")
    staging = f"{run}/staging"
    cuts = [dt.datetime(2027, 1, 2, 12, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 5, tzinfo=dt.timezone.utc)]
    _write_parts(raw, staging, cuts, "extract_ts")
    source = f"{run}/source"
    import shutil

    shutil.copytree(f"{staging}/slice00", f"{source}/slice00")
    summary_stream.score_stream(spark, f"{source}/*", model, f"{run}/out", f"{run}/ck")
    for name in ("slice01", "slice02"):
        shutil.copytree(f"{staging}/{name}", f"{source}/{name}")
    # A repeated delivery of the first slice changes nothing.
    shutil.copytree(f"{staging}/slice00", f"{source}/slice00_again")
    sink = summary_stream.score_stream(spark, f"{source}/*", model, f"{run}/out", f"{run}/ck")
    streamed = {r[KEY]: (r["segment"], r["extract_ts"]) for r in sink.segments.read().collect()}
    batch = {r[KEY]: (r["segment"], r["extract_ts"]) for r in jobs.score_new_summaries(spark, sf001).collect()}
    assert streamed == batch
    counts = {r["segment"]: r["holders"] for r in sink.counts.read().collect()}
    assert sum(counts.values()) == len(streamed)


def test_daily_spend_stream_counts_each_txn_once(spark, sf001):
    raw = card_txns(spark, sf001)
    run = tempfile.mkdtemp(prefix="daily-stream-")
    source = f"{run}/source"
    cuts = [dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)]
    _write_parts(raw, f"{source}", cuts[:1], "posted_ts")
    txn_stream.daily_spend_stream(spark, f"{source}/*", f"{run}/daily", f"{run}/ck")
    rest = raw.where(F.col("posted_ts") >= F.lit(cuts[0]))
    rest.coalesce(1).write.parquet(f"{source}/later")
    # Copies of already-streamed rows arrive again after the restart.
    raw.where(F.col("posted_ts") < F.lit(cuts[0])).limit(200).coalesce(1).write.parquet(f"{source}/resent")
    table = txn_stream.daily_spend_stream(spark, f"{source}/*", f"{run}/daily", f"{run}/ck")
    got = {(r["cust_id"], r["day"]): (round(r["spend"], 6), r["txns"]) for r in table.read().collect()}
    kind = F.lower(F.trim("kind"))
    want_df = (
        raw.where(kind.isin("purchase", "installment_purchase") & F.col("amount").isNotNull())
        .dropDuplicates(["txn_id"])
        .groupBy("cust_id", F.to_date("txn_ts").alias("day"))
        .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("txns"))
    )
    want = {(r["cust_id"], r["day"]): (round(r["spend"], 6), r["txns"]) for r in want_df.collect()}
    assert got == want


def test_weekly_stream_emits_closed_weeks_and_drops_too_late_rows(spark):
    # Made-up feed rows for the test: two weeks of use, then a row far past the lateness limit.
    from cardseg.sources.schemas import CARD_TXNS

    utc = dt.timezone.utc
    rows = [
        (1, "H1", dt.datetime(2026, 7, 6, 10, tzinfo=utc), dt.datetime(2026, 7, 6, 11, tzinfo=utc), "purchase", 10.0, 5, None, "x"),
        (1, "H1", dt.datetime(2026, 7, 6, 10, tzinfo=utc), dt.datetime(2026, 7, 6, 11, tzinfo=utc), "purchase", 10.0, 5, None, "x"),
        (2, "H1", dt.datetime(2026, 7, 8, 10, tzinfo=utc), dt.datetime(2026, 7, 8, 11, tzinfo=utc), " Purchase", 5.0, 5, None, "x"),
        (3, "H1", dt.datetime(2026, 7, 14, 9, tzinfo=utc), dt.datetime(2026, 7, 14, 9, tzinfo=utc), "payment", 99.0, None, None, "x"),
        (4, "H2", dt.datetime(2026, 8, 20, 9, tzinfo=utc), dt.datetime(2026, 8, 20, 9, tzinfo=utc), "purchase", 7.0, 5, None, "x"),
    ]
    late = [(5, "H1", dt.datetime(2026, 7, 7, 9, tzinfo=utc), dt.datetime(2026, 8, 21, 9, tzinfo=utc), "purchase", 1000.0, 5, None, "x")]
    run = tempfile.mkdtemp(prefix="weekly-stream-")
    spark.createDataFrame(rows, CARD_TXNS).coalesce(1).write.parquet(f"{run}/source/part1")
    txn_stream.weekly_spend_stream(spark, f"{run}/source/*", f"{run}/out", f"{run}/ck")
    spark.createDataFrame(late, CARD_TXNS).coalesce(1).write.parquet(f"{run}/source/part2")
    out = txn_stream.weekly_spend_stream(spark, f"{run}/source/*", f"{run}/out", f"{run}/ck")
    got = {(r["cust_id"], r["week_start"].date()): (r["spend"], r["txns"]) for r in spark.read.parquet(out).collect()}
    # The week of 6 July closed once use time passed 3 August; the row used on 7 July and
    # posted on 21 August is beyond the 14-day limit and is dropped. The week of 17 August
    # has not closed yet, so it is not emitted.
    assert got == {("H1", dt.date(2026, 7, 6)): (15.0, 2)}
