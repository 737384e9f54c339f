"""Building the 18-column holder summary from other tables.

``build_card_summaries`` derives the segmentation input from the raw feed and the
statements, so the same jobs can run where no summary extract is delivered.
``card_accounts`` derives a stand-in extract with the same columns from generic
customer and order tables. Both are per-holder aggregates followed by one join on
the holder key; nothing is broadcast because both sides grow with the holders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardseg.functions.columns import SPEND_KINDS, in_window, utc_month
from cardseg.operators.statements import holder_statement_rollup


def build_card_summaries(clean_txns: DataFrame, current_stmts: DataFrame) -> DataFrame:
    """The 18 summary columns per holder from the clean feed and the valid statements.

    Amounts are six-month totals inside the card window; frequencies are the share
    of statement cycles (months of service) with that kind of activity; balance and
    limit come from the latest statement; tenure is the number of cycles.
    """
    rows = clean_txns.where(in_window("txn_ts"))
    kind, amount = F.col("kind"), F.col("amount")

    def total(*kinds: str) -> Column:
        return F.coalesce(F.sum(F.when(kind.isin(*kinds), amount)), F.lit(0.0))

    def active(*kinds: str) -> Column:
        return F.max(kind.isin(*kinds).cast("int"))

    # Two levels instead of distinct counts: per holder and month (combined map-side),
    # then per holder, so no row is expanded and the holder shuffle carries <= 6 rows each.
    monthly = rows.groupBy("cust_id", utc_month("txn_ts").alias("month")).agg(
        total("purchase").alias("oneoff"),
        total("installment_purchase").alias("inst"),
        total("cash_advance").alias("cash"),
        total("payment").alias("paid"),
        F.count_if(kind == "cash_advance").alias("cash_trx"),
        F.count_if(kind.isin(*SPEND_KINDS)).alias("buy_trx"),
        active(*SPEND_KINDS).alias("m_buy"),
        active("purchase").alias("m_oneoff"),
        active("installment_purchase").alias("m_inst"),
        active("cash_advance").alias("m_cash"),
    )
    activity = monthly.groupBy("cust_id").agg(
        *[F.sum(c).alias(c) for c in ("oneoff", "inst", "cash", "paid")],
        *[F.sum(c).cast("int").alias(c) for c in ("cash_trx", "buy_trx")],
        *[F.sum(c).alias(c) for c in ("m_buy", "m_oneoff", "m_inst", "m_cash")],
    )
    latest = F.max(F.struct("cycle_end", "closing_balance", "credit_limit"))
    stmt = current_stmts.groupBy("cust_id").agg(
        latest.alias("_last"),
        F.count_if(F.col("closing_balance") > 0).alias("m_balance"),
        F.sum(F.least("minimum_due", "amount_paid")).alias("min_paid"),
        F.max("loaded_ts").alias("extract_ts"),
    )
    rollup = holder_statement_rollup(current_stmts).select("cust_id", "cycles", "full_paid_share")
    per = stmt.join(rollup, on="cust_id", how="inner").join(activity, on="cust_id", how="left")
    cycles = F.col("cycles").cast("double")

    def share(c: str) -> Column:
        return F.least(F.coalesce(F.col(c), F.lit(0)).cast("double") / cycles, F.lit(1.0))

    zero = F.lit(0.0)
    return per.select(
        F.col("cust_id").alias("CUST_ID"),
        F.col("_last.closing_balance").alias("BALANCE"),
        share("m_balance").alias("BALANCE_FREQUENCY"),
        (F.coalesce("oneoff", zero) + F.coalesce("inst", zero)).alias("PURCHASES"),
        F.coalesce("oneoff", zero).alias("ONEOFF_PURCHASES"),
        F.coalesce("inst", zero).alias("INSTALLMENTS_PURCHASES"),
        F.coalesce("cash", zero).alias("CASH_ADVANCE"),
        share("m_buy").alias("PURCHASES_FREQUENCY"),
        share("m_oneoff").alias("ONEOFF_PURCHASES_FREQUENCY"),
        share("m_inst").alias("PURCHASES_INSTALLMENTS_FREQUENCY"),
        share("m_cash").alias("CASH_ADVANCE_FREQUENCY"),
        F.coalesce("cash_trx", F.lit(0)).alias("CASH_ADVANCE_TRX"),
        F.coalesce("buy_trx", F.lit(0)).alias("PURCHASES_TRX"),
        F.col("_last.credit_limit").alias("CREDIT_LIMIT"),
        F.coalesce("paid", zero).alias("PAYMENTS"),
        F.col("min_paid").alias("MINIMUM_PAYMENTS"),
        F.col("full_paid_share").alias("PRC_FULL_PAYMENT"),
        F.col("cycles").cast("int").alias("TENURE"),
        "extract_ts",
    )


def card_accounts(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """A stand-in holder extract from customer and order tables.

    Orders play transactions and their priority decides the kind: urgent orders are
    cash advances, high and medium ones one-off purchases, the rest instalments. A
    calendar year is one period; money is summed in integer cents. Customers
    without a finished order get a null MINIMUM_PAYMENTS.
    """
    prio = F.col("o_orderpriority")
    txn = orders.select(
        F.col("o_custkey").alias("cust"),
        F.year("o_orderdate").alias("yr"),
        F.round(F.col("o_totalprice") * 100).cast("bigint").alias("cents"),
        F.col("o_orderstatus").alias("status"),
        F.when(prio == "1-URGENT", "cash").when(prio.isin("2-HIGH", "3-MEDIUM"), "oneoff").otherwise("inst").alias("kind"),
    )
    k, st, cents = F.col("kind"), F.col("status"), F.col("cents")

    def csum(cond: Column) -> Column:
        return F.sum(F.when(cond, cents).otherwise(F.lit(0)))

    def seen(cond: Column) -> Column:
        return F.max(cond.cast("int"))

    # Per customer and year first (combined map-side), then per customer: year counts are
    # sums of per-year flags, so no distinct aggregate expands the rows.
    yearly = txn.groupBy("cust", "yr").agg(
        F.count(F.lit(1)).alias("n"),
        csum(st == "O").alias("open_c"),
        csum(st == "F").alias("paid_c"),
        F.min(F.when(st == "F", cents)).alias("min_paid_c"),
        F.count(F.when(st == "F", 1)).alias("n_paid"),
        csum(k == "oneoff").alias("oneoff_c"),
        csum(k == "inst").alias("inst_c"),
        csum(k == "cash").alias("cash_c"),
        F.count(F.when(k == "cash", 1)).alias("n_cash"),
        seen(k != "cash").alias("y_buy"),
        seen(k == "oneoff").alias("y_oneoff"),
        seen(k == "inst").alias("y_inst"),
        seen(k == "cash").alias("y_cash"),
    )
    roll = yearly.groupBy("cust").agg(
        (F.max("yr") - F.min("yr") + 1).alias("span"),
        F.count("yr").alias("y_any"),
        F.min("min_paid_c").alias("min_paid_c"),
        *[
            F.sum(c).alias(c)
            for c in ("n", "open_c", "paid_c", "n_paid", "oneoff_c", "inst_c", "cash_c", "n_cash")
        ],
        # Orders without a date count in the money totals but in no year.
        *[F.sum(F.when(F.col("yr").isNotNull(), F.col(c))).alias(c) for c in ("y_buy", "y_oneoff", "y_inst", "y_cash")],
    )
    j = customer.join(roll, customer["c_custkey"] == roll["cust"], "left")

    def money(c: Column) -> Column:
        return c.cast("double") / 100

    def per_span(c: str) -> Column:
        return F.col(c).cast("double") / F.col("span")

    return j.select(
        F.col("c_name").alias("CUST_ID"),
        money(F.col("open_c")).alias("BALANCE"),
        per_span("y_any").alias("BALANCE_FREQUENCY"),
        money(F.col("oneoff_c") + F.col("inst_c")).alias("PURCHASES"),
        money(F.col("oneoff_c")).alias("ONEOFF_PURCHASES"),
        money(F.col("inst_c")).alias("INSTALLMENTS_PURCHASES"),
        money(F.col("cash_c")).alias("CASH_ADVANCE"),
        per_span("y_buy").alias("PURCHASES_FREQUENCY"),
        per_span("y_oneoff").alias("ONEOFF_PURCHASES_FREQUENCY"),
        per_span("y_inst").alias("PURCHASES_INSTALLMENTS_FREQUENCY"),
        per_span("y_cash").alias("CASH_ADVANCE_FREQUENCY"),
        F.col("n_cash").cast("int").alias("CASH_ADVANCE_TRX"),
        (F.col("n") - F.col("n_cash")).cast("int").alias("PURCHASES_TRX"),
        (F.round((F.col("c_acctbal") + 1000) * 100) * 5).alias("CREDIT_LIMIT"),
        money(F.col("paid_c")).alias("PAYMENTS"),
        money(F.col("min_paid_c")).alias("MINIMUM_PAYMENTS"),
        (F.col("n_paid").cast("double") / F.col("n")).alias("PRC_FULL_PAYMENT"),
        F.col("span").cast("int").alias("TENURE"),
    )
