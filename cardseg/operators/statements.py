"""Monthly statements: the valid statement per cycle and per-holder summaries.

Re-issued statements share (cust_id, cycle_end) with a later ``loaded_ts``. The
valid one is the greatest (loaded_ts, statement_id) per cycle, taken with one
``max`` over a struct, which combines map-side. The per-holder rollup then needs
the previous cycle of each statement; statements are shuffled once by holder and
the window and the final aggregate both reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = (
    "statement_id",
    "cust_id",
    "cycle_end",
    "credit_limit",
    "closing_balance",
    "minimum_due",
    "amount_paid",
    "loaded_ts",
)


def current_statements(statements: DataFrame) -> DataFrame:
    """One row per (cust_id, cycle_end): the latest load, then the greatest statement_id."""
    others = [c for c in statements.columns if c not in ("cust_id", "cycle_end", "loaded_ts", "statement_id")]
    latest = F.max(F.struct("loaded_ts", "statement_id", *others)).alias("_s")
    picked = statements.groupBy("cust_id", "cycle_end").agg(latest)
    return picked.select(
        *[F.col(c) if c in ("cust_id", "cycle_end") else F.col(f"_s.{c}").alias(c) for c in statements.columns]
    )


def holder_statement_rollup(current: DataFrame) -> DataFrame:
    """Per holder: cycles, latest known limit, mean closing balance and share of cycles paid in full.

    A cycle counts towards the share when the previous calendar month's statement
    exists with a positive closing balance; it is paid in full when amount_paid
    covers that balance.
    """
    by_holder = current.repartition("cust_id")
    w = Window.partitionBy("cust_id").orderBy("cycle_end")
    prev_end = F.lag("cycle_end").over(w)
    prev_bal = F.lag("closing_balance").over(w)
    staged = by_holder.select(
        "cust_id",
        "cycle_end",
        "credit_limit",
        "closing_balance",
        "amount_paid",
        prev_end.alias("_prev_end"),
        prev_bal.alias("_prev_bal"),
    )
    eligible = (F.col("_prev_end") == F.last_day(F.add_months("cycle_end", -1))) & (F.col("_prev_bal") > 0)
    paid = eligible & (F.col("amount_paid") >= F.col("_prev_bal"))
    latest_limit = F.max(F.when(F.col("credit_limit").isNotNull(), F.struct("cycle_end", "credit_limit")))
    return staged.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("cycles"),
        latest_limit["credit_limit"].alias("credit_limit"),
        F.avg("closing_balance").alias("avg_balance"),
        F.try_divide(F.count_if(paid).cast("double"), F.count_if(eligible).cast("double")).alias("full_paid_share"),
    )


def judged_payments(current: DataFrame, *keep: str) -> DataFrame:
    """Every statement with the minimum ``due`` before it, and whether its payment was ``checked`` and ``missed``.

    A payment is checked against the minimum due of the statement one calendar month
    before; without that statement, or with nothing due on it, there is nothing to check.
    Cycles end on the last day of a month. A holder's statements stay in one task.
    """
    by_holder = current.select("cust_id", "cycle_end", "minimum_due", "amount_paid", *keep).repartition("cust_id")
    w = Window.partitionBy("cust_id").orderBy("cycle_end")
    due = F.when(F.lag("cycle_end").over(w) == F.last_day(F.add_months("cycle_end", -1)), F.lag("minimum_due").over(w))
    due = F.when(~F.isnan(due) & (due > 0), due)
    return by_holder.select("cust_id", "cycle_end", "amount_paid", due.alias("due"), *keep).select(
        "cust_id",
        "cycle_end",
        "due",
        F.col("due").isNotNull().alias("checked"),
        F.coalesce(F.col("amount_paid") < F.col("due"), F.lit(False)).alias("missed"),
        *keep,
    )


def missed_minimum_payments(current: DataFrame) -> DataFrame:
    """Holders who paid less than the minimum due: how often, and how many months in a row.

    Payments are judged as in ``judged_payments``. Returns only holders who missed one, with
    ``checked`` and ``missed`` payments, the ``longest_run`` of missed ones in consecutive
    months and ``missed_latest``, whether the latest statement is one of them.
    """
    w = Window.partitionBy("cust_id").orderBy("cycle_end")
    judged = judged_payments(current)
    # A missed payment follows the statement of the month before, so neighbours in time are
    # consecutive months; every payment that was not missed starts a new run.
    runs = judged.withColumn("run", F.count_if(~F.col("missed")).over(w))
    per_run = runs.groupBy("cust_id", "run").agg(
        F.count_if("checked").alias("checked"),
        F.count_if("missed").alias("missed"),
        F.max(F.struct("cycle_end", "missed")).alias("latest"),
    )
    return (
        per_run.groupBy("cust_id")
        .agg(
            F.sum("checked").alias("checked"),
            F.sum("missed").alias("missed"),
            F.max("missed").alias("longest_run"),
            F.max("latest")["missed"].alias("missed_latest"),
        )
        .where(F.col("missed") > 0)
    )
