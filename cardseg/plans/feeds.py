"""Transaction, statement and merchant queries over a data folder.

Each function takes a Spark session and a folder holding the input tables and
returns a DataFrame. Jobs that maintain a table publish a new version of it under
the shared folder (see ``tables.PublishedTable``) and return what they published.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.operators import derive, habits, merchants as merchant_ops, prediction, statements as stmt_ops, summaries, txns
from cardseg.plans import segments
from cardseg.plans.segments import segment_holders
from cardseg.plans.tables import PublishedTable
from cardseg.session import shared_dir
from cardseg.sources import tables

log = logging.getLogger(__name__)

# Reference SQL (DuckDB, tables as views under their names, time zone UTC).

_WINDOW = "txn_ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND txn_ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_KINDS = "('purchase', 'installment_purchase', 'cash_advance', 'payment', 'refund')"

DEDUPE_CARD_TXNS_SQL = f"""
SELECT DISTINCT txn_id, cust_id, txn_ts, posted_ts, lower(trim(kind)) AS kind, amount, merchant_id, installments
FROM card_txns WHERE lower(trim(kind)) IN {_KINDS} AND amount IS NOT NULL
"""

HOLDER_TXN_ROLLUP_SQL = f"""
SELECT cust_id,
  coalesce(sum(amount) FILTER (kind IN ('purchase', 'installment_purchase')), 0) AS purchases,
  coalesce(sum(amount) FILTER (kind = 'purchase'), 0) AS oneoff_purchases,
  coalesce(sum(amount) FILTER (kind = 'installment_purchase'), 0) AS installments_purchases,
  coalesce(sum(amount) FILTER (kind = 'cash_advance'), 0) AS cash_advance,
  coalesce(sum(amount) FILTER (kind = 'payment'), 0) AS payments,
  coalesce(sum(amount) FILTER (kind = 'refund'), 0) AS refunds,
  count(*) FILTER (kind IN ('purchase', 'installment_purchase')) AS purchases_trx,
  count(*) FILTER (kind = 'cash_advance') AS cash_advance_trx
FROM ({DEDUPE_CARD_TXNS_SQL}) t WHERE {_WINDOW} GROUP BY cust_id
"""

LATE_TXN_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', posted_ts) AS DATE) AS month, count(*) AS txns,
  count(*) FILTER (epoch_us(posted_ts) - epoch_us(txn_ts) > 7 * 86400000000) AS late_txns,
  count(*) FILTER (epoch_us(posted_ts) - epoch_us(txn_ts) > 7 * 86400000000) / count(*) AS late_share,
  CAST(floor(max(epoch_us(posted_ts) - epoch_us(txn_ts)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM ({DEDUPE_CARD_TXNS_SQL}) t GROUP BY 1
"""

# Exact distinct holders per month; the query may differ by its approximation error.
APPROX_DISTINCT_ACTIVE_HOLDERS_SQL = f"""
SELECT CAST(date_trunc('month', txn_ts) AS DATE) AS month, count(DISTINCT cust_id) AS active_holders
FROM ({DEDUPE_CARD_TXNS_SQL}) t GROUP BY 1
"""

_PURCHASES = f"""
SELECT * FROM ({DEDUPE_CARD_TXNS_SQL}) WHERE kind IN ('purchase', 'installment_purchase') AND isfinite(amount)
"""

RFM_SCORES_SQL = f"""
WITH holders AS (
  SELECT cust_id, CAST(max(txn_ts) AS DATE) AS last_day, count(*) AS purchases, round(sum(amount), 2) AS spend
  FROM ({_PURCHASES}) t WHERE {_WINDOW} GROUP BY cust_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INT) AS recency,
  CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency,
  CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS monetary
FROM holders
"""

UNUSUAL_PURCHASES_SQL = f"""
SELECT txn_id, cust_id, kind, txn_ts, amount, earlier, exp(logs / earlier) AS usual, round(amount / exp(logs / earlier), 6) AS ratio
FROM (
  SELECT *, count(*) OVER past AS earlier, sum(ln(amount)) OVER past AS logs
  FROM (SELECT *, epoch_us(txn_ts) AS instant FROM ({_PURCHASES}) WHERE amount > 0)
  WINDOW past AS (PARTITION BY cust_id, kind ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE earlier >= 5 AND round(amount / exp(logs / earlier), 6) >= 10
"""

TXN_VALIDATION_SQL = f"""
SELECT txn_id, reason IS NULL AS accepted, reason FROM (
  SELECT t.txn_id, CASE
    WHEN lower(trim(t.kind)) NOT IN {_KINDS} THEN 'bad_kind'
    WHEN t.amount IS NULL THEN 'null_amount'
    WHEN t.merchant_id IS NOT NULL AND m.merchant_id IS NULL THEN 'unknown_merchant'
    WHEN NOT ({_WINDOW}) THEN 'outside_window'
    WHEN t.posted_ts < t.txn_ts THEN 'posted_before_use'
  END AS reason
  FROM card_txns t LEFT JOIN (SELECT DISTINCT merchant_id FROM merchants) m ON t.merchant_id = m.merchant_id)
"""

CURRENT_STATEMENTS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM statements)
QUALIFY row_number() OVER (PARTITION BY cust_id, cycle_end ORDER BY loaded_ts DESC, statement_id DESC) = 1
"""

LIMIT_RAISE_EFFECT_SQL = f"""
WITH months AS (
  SELECT cust_id, CAST(date_trunc('month', cycle_end) AS DATE) AS month, credit_limit FROM ({CURRENT_STATEMENTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY cust_id, date_trunc('month', cycle_end) ORDER BY cycle_end DESC) = 1
), raises AS (
  SELECT a.cust_id, min(a.month) AS raised FROM months a JOIN months b
  ON a.cust_id = b.cust_id AND b.month = a.month - INTERVAL 1 MONTH AND a.credit_limit > b.credit_limit
  WHERE NOT isnan(a.credit_limit) AND NOT isnan(b.credit_limit) GROUP BY a.cust_id
), spent AS (
  SELECT cust_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month, sum(amount) AS spend FROM ({_PURCHASES}) GROUP BY ALL
), held AS (
  SELECT month, raised, coalesce(spend, 0) AS spend
  FROM months LEFT JOIN raises USING (cust_id) LEFT JOIN spent USING (cust_id, month)
), others AS (SELECT month, avg(spend) AS usual FROM held WHERE raised IS NULL GROUP BY month)
SELECT CAST(date_diff('month', raised, month) AS INT) AS month_offset, count(*) AS holders, avg(spend) AS avg_spend, avg(usual) AS baseline
FROM held LEFT JOIN others USING (month) WHERE raised IS NOT NULL GROUP BY 1
"""

HOLDER_STATEMENT_ROLLUP_SQL = f"""
WITH s AS (
  SELECT *, lag(cycle_end) OVER w AS prev_end, lag(closing_balance) OVER w AS prev_bal
  FROM ({CURRENT_STATEMENTS_SQL}) c WINDOW w AS (PARTITION BY cust_id ORDER BY cycle_end)),
e AS (SELECT *, prev_end = last_day(cycle_end - INTERVAL 1 MONTH) AND prev_bal > 0 AS eligible FROM s)
SELECT cust_id, count(*) AS cycles,
  arg_max(credit_limit, cycle_end) FILTER (credit_limit IS NOT NULL) AS credit_limit,
  avg(closing_balance) AS avg_balance,
  CAST(count(*) FILTER (eligible AND amount_paid >= prev_bal) AS DOUBLE)
    / nullif(count(*) FILTER (eligible), 0) AS full_paid_share
FROM e GROUP BY cust_id
"""

SUMMARY_TXN_RECONCILIATION_SQL = f"""
WITH e AS (SELECT CUST_ID, PURCHASES FROM ({segments.CURRENT_SUMMARIES_SQL}) c),
f AS ({HOLDER_TXN_ROLLUP_SQL})
SELECT coalesce(e.CUST_ID, f.cust_id) AS CUST_ID, e.PURCHASES AS extract_purchases, f.purchases AS feed_purchases,
  (round(f.purchases * 100) - round(e.PURCHASES * 100)) / 100 AS diff,
  CASE WHEN f.cust_id IS NULL THEN 'extract_only' WHEN e.CUST_ID IS NULL THEN 'feed_only'
       WHEN abs(round(f.purchases * 100) - round(e.PURCHASES * 100)) <= 1 THEN 'match' ELSE 'mismatch' END AS status
FROM e FULL OUTER JOIN f ON e.CUST_ID = f.cust_id
"""

CARD_ACCOUNTS_FIXTURE_SQL = """
WITH txn AS (
  SELECT o_custkey AS cust, year(o_orderdate) AS yr, CAST(round(o_totalprice * 100) AS BIGINT) AS cents,
         o_orderstatus AS status,
         CASE WHEN o_orderpriority = '1-URGENT' THEN 'cash'
              WHEN o_orderpriority IN ('2-HIGH', '3-MEDIUM') THEN 'oneoff' ELSE 'inst' END AS kind
  FROM orders
), roll AS (
  SELECT cust, max(yr) - min(yr) + 1 AS span, count(*) AS n,
         sum(CASE WHEN status = 'O' THEN cents ELSE 0 END) AS open_c,
         sum(CASE WHEN status = 'F' THEN cents ELSE 0 END) AS paid_c,
         min(CASE WHEN status = 'F' THEN cents END) AS min_paid_c,
         count(CASE WHEN status = 'F' THEN 1 END) AS n_paid,
         sum(CASE WHEN kind = 'oneoff' THEN cents ELSE 0 END) AS oneoff_c,
         sum(CASE WHEN kind = 'inst' THEN cents ELSE 0 END) AS inst_c,
         sum(CASE WHEN kind = 'cash' THEN cents ELSE 0 END) AS cash_c,
         count(CASE WHEN kind = 'cash' THEN 1 END) AS n_cash,
         count(DISTINCT yr) AS y_any,
         count(DISTINCT CASE WHEN kind <> 'cash' THEN yr END) AS y_buy,
         count(DISTINCT CASE WHEN kind = 'oneoff' THEN yr END) AS y_oneoff,
         count(DISTINCT CASE WHEN kind = 'inst' THEN yr END) AS y_inst,
         count(DISTINCT CASE WHEN kind = 'cash' THEN yr END) AS y_cash
  FROM txn GROUP BY cust
)
SELECT c_name AS CUST_ID, CAST(open_c AS DOUBLE) / 100 AS BALANCE, CAST(y_any AS DOUBLE) / span AS BALANCE_FREQUENCY,
       CAST(oneoff_c + inst_c AS DOUBLE) / 100 AS PURCHASES, CAST(oneoff_c AS DOUBLE) / 100 AS ONEOFF_PURCHASES,
       CAST(inst_c AS DOUBLE) / 100 AS INSTALLMENTS_PURCHASES, CAST(cash_c AS DOUBLE) / 100 AS CASH_ADVANCE,
       CAST(y_buy AS DOUBLE) / span AS PURCHASES_FREQUENCY, CAST(y_oneoff AS DOUBLE) / span AS ONEOFF_PURCHASES_FREQUENCY,
       CAST(y_inst AS DOUBLE) / span AS PURCHASES_INSTALLMENTS_FREQUENCY, CAST(y_cash AS DOUBLE) / span AS CASH_ADVANCE_FREQUENCY,
       CAST(n_cash AS INT) AS CASH_ADVANCE_TRX, CAST(n - n_cash AS INT) AS PURCHASES_TRX,
       round((c_acctbal + 1000) * 100) * 5 AS CREDIT_LIMIT, CAST(paid_c AS DOUBLE) / 100 AS PAYMENTS,
       CAST(min_paid_c AS DOUBLE) / 100 AS MINIMUM_PAYMENTS, CAST(n_paid AS DOUBLE) / n AS PRC_FULL_PAYMENT,
       CAST(span AS INT) AS TENURE
FROM customer LEFT JOIN roll ON c_custkey = cust
"""


def table(spark: SparkSession, name: str) -> PublishedTable:
    return PublishedTable(spark, f"{shared_dir(spark)}/cardseg/tables/{name}")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return txns.dedupe_card_txns(tables.card_txns(spark, data_dir))


def _window_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return txns.window_txns_by_holder(tables.card_txns(spark, data_dir))


def dedupe_card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean feed partitioned by posting date and the quarantined rows; return the clean feed."""
    raw = tables.card_txns(spark, data_dir)
    clean = txns.clean_feed_by_posting_date(raw)
    path = table(spark, "card_txns_clean").publish(clean, partition_by=["posted_date"])
    table(spark, "card_txns_quarantine").publish(txns.quarantined_txns(raw))
    return spark.read.parquet(path).select(*txns.CLEAN_COLUMNS)


def txn_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw row; write rejected rows to quarantine and log the count per reason."""
    checked = txns.txn_checks(tables.card_txns(spark, data_dir), tables.merchants(spark, data_dir))
    path = table(spark, "txn_checks").publish(checked)
    published = spark.read.parquet(path)
    table(spark, "txn_rejects").publish(published.where(~F.col("accepted")))
    counts = published.groupBy("reason").count().collect()
    log.info("transaction checks: %s", {r["reason"]: r["count"] for r in counts})
    return published.select("txn_id", "accepted", "reason")



def holder_txn_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month totals per holder, published as a table keyed by cust_id."""
    rollup = txns.holder_txn_rollup(_window_feed(spark, data_dir))
    return spark.read.parquet(table(spark, "holder_txn_rollup").publish(rollup))


def late_txn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return txns.late_txn_report(_clean(spark, data_dir))


def approx_distinct_active_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return txns.approx_active_holders(_clean(spark, data_dir))


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segment_holders(spark, data_dir)
    return seg.plane.points.select(KEY, seg.segment().cast("int").alias("segment"))


def monthly_spend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return txns.monthly_spend_by_segment(_window_feed(spark, data_dir), _segments(spark, data_dir))


def merchant_spend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return txns.merchant_spend_by_segment(
        _window_feed(spark, data_dir), tables.merchants(spark, data_dir), _segments(spark, data_dir)
    )


def top_merchants_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return txns.top_merchants_per_segment(
        _window_feed(spark, data_dir), tables.merchants(spark, data_dir), _segments(spark, data_dir)
    )


def category_affinity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which merchant categories the same holders use, within each segment."""
    return txns.category_affinity(_window_feed(spark, data_dir), tables.merchants(spark, data_dir), _segments(spark, data_dir))


def missed_minimum_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders who paid less than the minimum due, with their segment (null if they have none)."""
    missed = stmt_ops.missed_minimum_payments(stmt_ops.current_statements(tables.statements(spark, data_dir)))
    found = _segments(spark, data_dir).select(F.col(KEY).alias("cust_id"), "segment")
    return missed.join(found, "cust_id", "left")


def missed_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk that each holder misses the latest minimum payment, from earlier statements, and what happened."""
    return prediction.missed_payment_risk(stmt_ops.current_statements(tables.statements(spark, data_dir)))


def limit_raise_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether holders spend more after their credit limit is raised."""
    current = stmt_ops.current_statements(tables.statements(spark, data_dir))
    return habits.limit_raise_effect(current, tables.card_txns(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders scored by how recently, how often and for how much they buy."""
    return habits.rfm_scores(tables.card_txns(spark, data_dir))


def unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases far above what the holder usually spends, for fraud checks."""
    return habits.unusual_purchases(tables.card_txns(spark, data_dir))


def merchant_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_ops.merchant_name_keys(tables.merchants(spark, data_dir))


def current_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-issued statements into a table keyed by (cust_id, cycle_end), latest load winning."""
    current = stmt_ops.current_statements(tables.statements(spark, data_dir))
    return spark.read.parquet(table(spark, "statements_current").publish(current)).select(*stmt_ops.COLUMNS)


def holder_statement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return stmt_ops.holder_statement_rollup(stmt_ops.current_statements(tables.statements(spark, data_dir)))


def build_card_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.build_card_summaries(
        _window_feed(spark, data_dir), stmt_ops.current_statements(tables.statements(spark, data_dir))
    )


def card_accounts_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.card_accounts(tables.read_table(spark, data_dir, "customer"), tables.read_table(spark, data_dir, "orders"))


def summary_txn_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered purchase totals against totals rebuilt from the feed, per holder in either.

    Totals are compared in whole cents, so a difference of one cent is a match at any size.
    """
    extract = summaries.current_summaries(tables.card_summaries(spark, data_dir)).select(
        F.col(KEY).alias("_k1"), F.col("PURCHASES").alias("extract_purchases")
    )
    feed = txns.holder_txn_rollup(_window_feed(spark, data_dir)).select(
        F.col("cust_id").alias("_k2"), F.col("purchases").alias("feed_purchases")
    )
    both = extract.join(feed, F.col("_k1") == F.col("_k2"), "full_outer")
    cents = F.round(F.col("feed_purchases") * 100) - F.round(F.col("extract_purchases") * 100)
    status = (
        F.when(F.col("_k2").isNull(), "extract_only")
        .when(F.col("_k1").isNull(), "feed_only")
        .when(F.abs(cents) <= 1, "match")
        .otherwise("mismatch")
    )
    return both.select(
        F.coalesce("_k1", "_k2").alias(KEY), "extract_purchases", "feed_purchases", (cents / 100).alias("diff"), status.alias("status")
    )


def summary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered summary row; write accepted and quarantined rows and log counts per reason."""
    checked = summaries.summary_checks(tables.card_summaries(spark, data_dir))
    path = table(spark, "summary_checks").publish(checked)
    published = spark.read.parquet(path)
    table(spark, "summaries_accepted").publish(published.where(F.col("accepted")).drop("reason", "accepted"))
    table(spark, "summaries_quarantine").publish(published.where(~F.col("accepted")))
    counts = published.groupBy("reason").count().collect()
    log.info("summary checks: %s", {r["reason"]: r["count"] for r in counts})
    return published.select(KEY, "extract_ts", "accepted", "reason")
