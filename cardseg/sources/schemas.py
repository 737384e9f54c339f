"""Declared schemas of the input tables.

Reading with a declared schema skips inference and footer merging, keeps column
types stable across deliveries and lets malformed CSV lines be caught.
"""

from pyspark.sql import types as T

CARD_SUMMARIES = T.StructType(
    [T.StructField("CUST_ID", T.StringType())]
    + [
        T.StructField(name, T.IntegerType() if name in ("CASH_ADVANCE_TRX", "PURCHASES_TRX", "TENURE") else T.DoubleType())
        for name in (
            "BALANCE",
            "BALANCE_FREQUENCY",
            "PURCHASES",
            "ONEOFF_PURCHASES",
            "INSTALLMENTS_PURCHASES",
            "CASH_ADVANCE",
            "PURCHASES_FREQUENCY",
            "ONEOFF_PURCHASES_FREQUENCY",
            "PURCHASES_INSTALLMENTS_FREQUENCY",
            "CASH_ADVANCE_FREQUENCY",
            "CASH_ADVANCE_TRX",
            "PURCHASES_TRX",
            "CREDIT_LIMIT",
            "PAYMENTS",
            "MINIMUM_PAYMENTS",
            "PRC_FULL_PAYMENT",
            "TENURE",
        )
    ]
    + [T.StructField("extract_ts", T.TimestampType())]
)

CARD_TXNS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("cust_id", T.StringType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("posted_ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("installments", T.IntegerType()),
        T.StructField("descriptor", T.StringType()),
    ]
)

STATEMENTS = T.StructType(
    [
        T.StructField("statement_id", T.LongType()),
        T.StructField("cust_id", T.StringType()),
        T.StructField("cycle_end", T.DateType()),
        T.StructField("credit_limit", T.DoubleType()),
        T.StructField("closing_balance", T.DoubleType()),
        T.StructField("minimum_due", T.DoubleType()),
        T.StructField("amount_paid", T.DoubleType()),
        T.StructField("loaded_ts", T.TimestampType()),
    ]
)

# The holder summary at each month end: the extract's columns and the date they stand for.
SUMMARY_SNAPSHOTS = T.StructType(
    [CARD_SUMMARIES["CUST_ID"], T.StructField("snapshot_date", T.DateType())]
    + [f for f in CARD_SUMMARIES.fields if f.name != "CUST_ID"]
)

HOLDER_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("cust_id", T.StringType()),
        T.StructField("spend_group", T.StringType()),
        T.StructField("reviewed_ts", T.TimestampType()),
    ]
)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("onboarded_ts", T.TimestampType()),
    ]
)

CUSTOMER = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]
)

BY_NAME = {
    "card_summaries": CARD_SUMMARIES,
    "card_txns": CARD_TXNS,
    "statements": STATEMENTS,
    "merchants": MERCHANTS,
    "summary_snapshots": SUMMARY_SNAPSHOTS,
    "holder_reviews": HOLDER_REVIEWS,
    "customer": CUSTOMER,
    "orders": ORDERS,
}
