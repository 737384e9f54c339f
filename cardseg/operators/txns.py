"""Cleaning and rolling up the raw card transaction feed.

The feed is the largest table. Every operator here filters and projects first (so
the Parquet scan reads only the columns it needs and pushes the predicates), and
aggregates per holder before anything is joined to holder-level tables, so a
shuffle carries at most one row per holder and group rather than one per
transaction. The merchant reference is fixed in size; Spark broadcasts it while it is
below the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardseg.functions.columns import (
    SPEND_KINDS,
    VALID_KINDS,
    first_true_index,
    in_window,
    normalised_kind,
    utc_day,
    utc_month,
)
from cardseg.session import materialize

CLEAN_COLUMNS = ("txn_id", "cust_id", "txn_ts", "posted_ts", "kind", "amount", "merchant_id", "installments")
MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_MICROS = 7 * 24 * MICROS_PER_HOUR


def with_normalised_kind(txns: DataFrame) -> DataFrame:
    return txns.withColumn("kind", normalised_kind("kind"))


def usable(kind: str = "kind") -> Column:
    """A normalised row is usable when its kind is valid and it has an amount (zero is fine)."""
    return F.col(kind).isin(*VALID_KINDS) & F.col("amount").isNotNull()


def dedupe_card_txns(txns: DataFrame) -> DataFrame:
    """One row per usable transaction id, kind normalised, other values unchanged.

    Rows sharing a txn_id are copies, so the unusable ones are dropped before the
    de-duplication shuffle, which combines copies map-side.
    """
    clean = with_normalised_kind(txns).where(usable())
    return clean.select(*CLEAN_COLUMNS).dropDuplicates(["txn_id"])


def window_txns_by_holder(txns: DataFrame) -> DataFrame:
    """One row per usable transaction of the card window, with each holder's rows in one task.

    The window filter runs first and reaches the scan. Copies of a transaction are equal and
    name the same holder, so one shuffle by holder serves both their removal and every
    later aggregate per holder.
    """
    rows = with_normalised_kind(txns.where(in_window("txn_ts"))).where(usable())
    return rows.select("txn_id", "cust_id", "txn_ts", "kind", "amount", "merchant_id").repartition("cust_id").distinct()


def clean_feed_by_posting_date(txns: DataFrame) -> DataFrame:
    """The clean feed with ``posted_date``, laid out for a table partitioned by posting date.

    Copies of a transaction share their posting time, so range-partitioning on
    (posted_date, txn_id) puts them in one task: the de-duplication needs no second
    shuffle, each task writes files for one or two dates only, and a busy date is
    split across tasks by txn_id instead of landing in one.
    """
    clean = with_normalised_kind(txns).where(usable()).select(*CLEAN_COLUMNS)
    dated = clean.withColumn("posted_date", posting_date())
    return dated.repartitionByRange("posted_date", "txn_id").dropDuplicates(["posted_date", "txn_id"])


def quarantined_txns(txns: DataFrame) -> DataFrame:
    """Rows set aside by ``dedupe_card_txns``, with the reason, repeats included."""
    norm = with_normalised_kind(txns)
    reason = F.when(~F.col("kind").isin(*VALID_KINDS), "bad_kind").when(F.col("amount").isNull(), "null_amount")
    return norm.withColumn("reason", reason).where(F.col("reason").isNotNull())


def merchant_key() -> Column:
    """The merchant to join by. Rows without one get keys of their own that match none.

    Should the join shuffle, they then spread over all tasks instead of meeting in one.
    """
    return F.coalesce("merchant_id", -1 - F.pmod(F.xxhash64("txn_id"), F.lit(1 << 20)))


TXN_REASONS = ("bad_kind", "null_amount", "unknown_merchant", "outside_window", "posted_before_use")


def txn_checks(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every raw row with ``reason`` (first failing check, or null) and ``accepted``."""
    known = merchants.select(F.col("merchant_id").alias("_merchant")).distinct().withColumn("_known", F.lit(True))
    joined = with_normalised_kind(txns).join(known, merchant_key() == F.col("_merchant"), "left").drop("_merchant")
    checks = [
        ~F.col("kind").isin(*VALID_KINDS),
        F.col("amount").isNull(),
        F.col("merchant_id").isNotNull() & F.col("_known").isNull(),
        ~in_window("txn_ts"),
        F.col("posted_ts") < F.col("txn_ts"),
    ]
    idx = first_true_index([F.coalesce(c, F.lit(False)) for c in checks])
    reasons = F.array(*[F.lit(r) for r in TXN_REASONS])
    reason = F.when(idx.isNotNull(), F.element_at(reasons, idx + 1))
    return joined.withColumn("reason", reason).drop("_known").withColumn("accepted", F.col("reason").isNull())


def holder_txn_rollup(clean: DataFrame) -> DataFrame:
    """Six-month totals and counts per holder from the clean feed (window on txn_ts)."""
    rows = clean.where(in_window("txn_ts"))
    kind, amount = F.col("kind"), F.col("amount")

    def total(*kinds: str) -> Column:
        return F.coalesce(F.sum(F.when(kind.isin(*kinds), amount)), F.lit(0.0))

    return (
        rows.groupBy("cust_id")
        .agg(
            total("purchase").alias("oneoff_purchases"),
            total("installment_purchase").alias("installments_purchases"),
            total("cash_advance").alias("cash_advance"),
            total("payment").alias("payments"),
            total("refund").alias("refunds"),
            F.count_if(kind.isin(*SPEND_KINDS)).alias("purchases_trx"),
            F.count_if(kind == "cash_advance").alias("cash_advance_trx"),
        )
        .select(
            "cust_id",
            (F.col("oneoff_purchases") + F.col("installments_purchases")).alias("purchases"),
            "oneoff_purchases",
            "installments_purchases",
            "cash_advance",
            "payments",
            "refunds",
            "purchases_trx",
            "cash_advance_trx",
        )
    )


def late_txn_report(clean: DataFrame) -> DataFrame:
    """Per posting month: transactions, late ones (over 7 days), their share, largest delay in hours."""
    delay = F.unix_micros("posted_ts") - F.unix_micros("txn_ts")
    return (
        clean.groupBy(utc_month("posted_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.count_if(delay > F.lit(LATE_AFTER_MICROS)).alias("late_txns"),
            F.max(delay).alias("_max_delay"),
        )
        .select(
            "month",
            "txns",
            "late_txns",
            (F.col("late_txns") / F.col("txns")).alias("late_share"),
            F.floor(F.col("_max_delay") / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("max_delay_hours"),
        )
    )


def approx_active_holders(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct holders per month of use, from mergeable HyperLogLog++ sketches.

    ``rsd`` 0.01 gives 2^14 registers (standard error about 0.86%), so a month's count
    is within 2% far more often than 95% of the time, and the sketch stays small
    enough to combine map-side cheaply.
    """
    return clean.groupBy(utc_month("txn_ts").alias("month")).agg(
        F.approx_count_distinct("cust_id", rsd).cast("bigint").alias("active_holders")
    )


def spend_rows(clean: DataFrame, kinds=SPEND_KINDS) -> DataFrame:
    return clean.where(in_window("txn_ts") & F.col("kind").isin(*kinds))


def monthly_spend_by_segment(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Spend, transactions and holders per segment and month of use.

    Transactions are first summed per holder and month, so the join to the segment
    table shuffles at most six rows per holder.
    """
    per_holder = spend_rows(clean).groupBy("cust_id", utc_month("txn_ts").alias("month")).agg(
        F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("txns")
    )
    joined = per_holder.join(segments.select(F.col("CUST_ID").alias("cust_id"), "segment"), on="cust_id", how="inner")
    return joined.groupBy("segment", "month").agg(
        F.sum("spend").alias("spend"), F.sum("txns").cast("bigint").alias("txns"), F.count(F.lit(1)).alias("holders")
    )


def _with_merchant(clean: DataFrame, merchants: DataFrame, cols: list[str]) -> DataFrame:
    ref = merchants.select(F.col("merchant_id").alias("_merchant"), *cols)
    return clean.join(ref, merchant_key() == F.col("_merchant"), "left").drop("_merchant")


def merchant_spend_by_segment(clean: DataFrame, merchants: DataFrame, segments: DataFrame) -> DataFrame:
    """Net spend, transactions and holders per segment and merchant category ('unknown' if none)."""
    rows = spend_rows(clean, SPEND_KINDS + ("refund",))
    with_cat = _with_merchant(rows, merchants, ["category"]).withColumn(
        "category", F.coalesce(F.col("category"), F.lit("unknown"))
    )
    per_holder = with_cat.groupBy("cust_id", "category").agg(
        F.sum("amount").alias("net_spend"), F.count(F.lit(1)).alias("txns")
    )
    joined = per_holder.join(segments.select(F.col("CUST_ID").alias("cust_id"), "segment"), on="cust_id", how="inner")
    return joined.groupBy("segment", "category").agg(
        F.sum("net_spend").alias("net_spend"),
        F.sum("txns").cast("bigint").alias("txns"),
        F.count(F.lit(1)).alias("holders"),
    )


def top_merchants_per_segment(clean: DataFrame, merchants: DataFrame, segments: DataFrame, n: int = 10) -> DataFrame:
    """The n merchants with the greatest net spend in each segment (ties by smaller id).

    Rows without a merchant take no rank.
    """
    rows = spend_rows(clean, SPEND_KINDS + ("refund",)).where(F.col("merchant_id").isNotNull())
    per_holder = rows.groupBy("cust_id", "merchant_id").agg(
        F.sum("amount").alias("net_spend"), F.count(F.lit(1)).alias("txns")
    )
    joined = per_holder.join(segments.select(F.col("CUST_ID").alias("cust_id"), "segment"), on="cust_id", how="inner")
    per_merchant = joined.groupBy("segment", "merchant_id").agg(
        F.sum("net_spend").alias("net_spend"), F.sum("txns").cast("bigint").alias("txns")
    )
    # One row per segment and merchant: a partition holds at most the merchant count, which is fixed.
    order = Window.partitionBy("segment").orderBy(F.col("net_spend").desc(), F.col("merchant_id"))
    top = per_merchant.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    names = merchants.select("merchant_id", F.trim("merchant_name").alias("merchant_name"))
    return top.join(names, on="merchant_id", how="left").select(
        "segment", "rank", "merchant_id", "merchant_name", "net_spend", "txns"
    )


def category_affinity(clean: DataFrame, merchants: DataFrame, segments: DataFrame) -> DataFrame:
    """How often holders of a segment buy in both of two merchant categories.

    Purchases of any amount count, of holders with a segment, at merchants with a category.
    ``support`` is the share of the segment's buying holders who use both categories, and
    ``lift`` how many times more that is than if the two were used independently. A holder's
    distinct categories are found first, so pairs grow with the categories, not the purchases.
    """
    category = F.col("category")
    bought = _with_merchant(spend_rows(clean), merchants, ["category"]).where(category.isNotNull())
    holders = bought.groupBy("cust_id").agg(F.sort_array(F.collect_set("category")).alias("used"))
    holders = holders.join(segments.select(F.col("CUST_ID").alias("cust_id"), "segment"), on="cust_id")
    # Every holder counts once for itself, for each category, and for each two of them.
    after = lambda a, i: F.transform(
        F.slice("used", i + 2, F.size("used") - i - 1), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))
    )
    none = F.lit(None).cast("string")
    alone = F.transform("used", lambda a: F.struct(a.alias("category_a"), none.alias("category_b")))
    itself = F.array(F.struct(none.alias("category_a"), none.alias("category_b")))
    counted = F.concat(itself, alone, F.flatten(F.transform("used", after)))
    # At most the square of the number of categories per segment.
    counts = materialize(
        holders.select("segment", F.inline(counted)).groupBy("segment", "category_a", "category_b").agg(F.count("*").alias("n"))
    )
    all_holders = counts.where("category_a IS NULL").select("segment", F.col("n").alias("holders"))
    users = counts.where("category_a IS NOT NULL AND category_b IS NULL")
    users_a = users.select("segment", "category_a", F.col("n").alias("users_a"))
    users_b = users.select("segment", F.col("category_a").alias("category_b"), F.col("n").alias("users_b"))
    pairs = counts.where("category_b IS NOT NULL").withColumnRenamed("n", "holders_both")
    both, n = F.col("holders_both").cast("double"), F.col("holders")
    return (
        pairs.join(all_holders, "segment")
        .join(users_a, ["segment", "category_a"])
        .join(users_b, ["segment", "category_b"])
        .select(
            "segment",
            "category_a",
            "category_b",
            "holders_both",
            (both / n).alias("support"),
            (both * n / (F.col("users_a").cast("double") * F.col("users_b"))).alias("lift"),
        )
    )


def posting_date(ts: str = "posted_ts") -> Column:
    return utc_day(ts)
