"""What holders usually buy: recency, frequency and value scores, and purchases out of the ordinary."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardseg.functions.columns import SPEND_KINDS, in_window, utc_day, utc_month
from cardseg.operators.quantiles import values_at_ranks
from cardseg.operators.txns import with_normalised_kind
from cardseg.session import materialize

SCORES = 5


def finite_purchases(txns: DataFrame) -> DataFrame:
    """Raw purchase rows with a finite amount, repeats included."""
    amount = F.col("amount")
    finite = (amount > -math.inf) & (amount < math.inf)  # NaN counts as greater than any number
    return with_normalised_kind(txns).where(F.col("kind").isin(*SPEND_KINDS) & finite)


def rfm_scores(txns: DataFrame) -> DataFrame:
    """Per holder of the card window: last purchase, purchases and spend, each scored from 1 to 5.

    A score is one more than the number of fifths of all holders that lie below the holder's
    value, so equal values score equally. The four values that part the scores are
    found by counting; holders are never sorted.
    """
    rows = finite_purchases(txns.where(in_window("txn_ts"))).select("txn_id", "cust_id", "txn_ts", "amount")
    holders = materialize(
        rows.repartition("cust_id")
        .distinct()
        .groupBy("cust_id")
        .agg(
            utc_day(F.max("txn_ts")).alias("last_day"),
            F.count("*").alias("purchases"),
            F.round(F.sum("amount"), 2).alias("spend"),
        )
        .withColumn("day", F.unix_date("last_day"))
    )
    n = holders.count()
    # At least s fifths of the holders lie below a value if the last one of these does.
    last = [-(-s * n // SCORES) - 1 for s in range(1, SCORES)] if n else []
    scored = {"day": "recency", "purchases": "frequency", "spend": "monetary"}
    values = values_at_ranks(holders, {c: last for c in scored}, n)

    def score(c: str) -> Column:
        above = [F.when(F.col(c) > F.lit(values[c, rank]), 1).otherwise(0) for rank in last]
        return sum(above, F.lit(1)).cast("int")

    return holders.select("cust_id", "last_day", "purchases", "spend", *[score(c).alias(name) for c, name in scored.items()])


def unusual_purchases(txns: DataFrame, times: float = 10.0, history: int = 5) -> DataFrame:
    """Purchases of at least ``times`` what the holder usually spent before on that kind.

    Usual is the geometric mean of all earlier purchases of the holder and kind, of which there
    must be at least ``history``. Purchases at the same instant don't count for each other.

    Days are added up first and carried forward, and only the purchases of one day are
    ordered together, so a holder with very many purchases is spread over many tasks.
    """
    rows = finite_purchases(txns).where(F.col("amount") > 0)
    rows = rows.select("txn_id", "cust_id", "kind", "txn_ts", "amount", utc_day("txn_ts").alias("day"))
    key = ["cust_id", "kind", "day"]
    rows = rows.repartition(*key).distinct()
    log = F.ln("amount")
    days_before = Window.partitionBy("cust_id", "kind").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("n"), F.sum(log).alias("log"))
        .select(*key, *[F.coalesce(F.sum(c).over(days_before), F.lit(0)).alias(f"{c}_before") for c in ("n", "log")])
    )
    same_day = Window.partitionBy(*key).orderBy(F.unix_micros("txn_ts")).rangeBetween(Window.unboundedPreceding, -1)
    today = rows.select("*", F.count("*").over(same_day).alias("n"), F.coalesce(F.sum(log).over(same_day), F.lit(0.0)).alias("log"))
    earlier = F.col("n") + F.col("n_before")
    found = today.join(carried, key).withColumn("earlier", earlier).where(F.col("earlier") >= max(history, 1))
    found = found.withColumn("usual", F.exp((F.col("log") + F.col("log_before")) / F.col("earlier")))
    found = found.withColumn("ratio", F.round(F.col("amount") / F.col("usual"), 6)).where(F.col("ratio") >= times)
    return found.select("txn_id", "cust_id", "kind", "txn_ts", "amount", "earlier", "usual", "ratio")


def limit_raise_effect(current: DataFrame, txns: DataFrame) -> DataFrame:
    """Mean monthly spend before and after a holder's first raise of the credit limit.

    ``current`` holds one statement per holder and cycle. A raise is a limit above that of the
    calendar month before. ``baseline`` is what holders without any raise spent on average in the
    same calendar months, which separates the effect of a raise from that of the season.
    """
    month = F.trunc("cycle_end", "month").alias("month")
    limit = F.max_by(F.when(~F.isnan("credit_limit"), F.col("credit_limit")), "cycle_end")
    months = current.groupBy("cust_id", month).agg(limit.alias("limit"))
    w = Window.partitionBy("cust_id").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    raised = follows & (F.col("limit") > F.lag("limit").over(w))
    months = months.select("cust_id", "month", F.when(raised, F.col("month")).alias("raised"))
    months = months.select("cust_id", "month", F.min("raised").over(Window.partitionBy("cust_id")).alias("raised"))

    bought = finite_purchases(txns).select("txn_id", "cust_id", utc_month("txn_ts").alias("month"), "amount")
    spend = bought.repartition("cust_id", "month").distinct().groupBy("cust_id", "month").agg(F.sum("amount").alias("spend"))
    offset = F.months_between("month", "raised").cast("int")
    # One row per month and offset from here on.
    sums = (
        months.join(spend, ["cust_id", "month"], "left")
        .groupBy("month", offset.alias("month_offset"))
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    )
    others = F.max(F.when(F.col("month_offset").isNull(), F.col("spend") / F.col("n"))).over(Window.partitionBy("month"))
    sums = sums.withColumn("others", others).where(F.col("month_offset").isNotNull())
    compared = F.sum(F.when(F.col("others").isNotNull(), F.col("n")))
    return sums.groupBy("month_offset").agg(
        F.sum("n").alias("holders"),
        (F.sum("spend") / F.sum("n")).alias("avg_spend"),
        (F.sum(F.col("others") * F.col("n")) / compared).alias("baseline"),
    )
