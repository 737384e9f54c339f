"""Predictions learned from known cases: spending groups and missed payments.

Both use multinomial or binary logistic regression on the logarithms of amounts. Its
best fit is unique, so the result does not depend on how the rows are spread, and only
sums of the size of the model reach the Spark driver.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardseg import FEATURES
from cardseg.functions.columns import missing
from cardseg.operators.statements import judged_payments
from cardseg.session import materialize

SPEND_GROUPS = ("low", "medium", "high")


def signed_log(c: str | Column) -> Column:
    """Logarithm that keeps the sign and 0; missing values become 0 and infinite ones the greatest number."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(missing(x), 0.0).otherwise(F.signum(x) * F.log1p(F.least(F.abs(x), F.lit(sys.float_info.max))))


def _with_vector(rows: DataFrame, inputs: Sequence[Column]) -> DataFrame:
    names = [f"_x{i}" for i in range(len(inputs))]
    wide = rows.select("*", *[c.alias(n) for c, n in zip(inputs, names)])
    return VectorAssembler(inputCols=names, outputCol="_x").transform(wide).drop(*names)


def _fit(known: DataFrame, label: str, family: str) -> LogisticRegressionModel:
    learner = LogisticRegression(featuresCol="_x", labelCol=label, family=family, regParam=1e-4, tol=1e-8)
    return learner.setPredictionCol("_class").setProbabilityCol("_p").setRawPredictionCol("_raw").fit(known)


def predict_spend_groups(holders: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``holders`` plus ``predicted_group``, learned from those in the train split with a ``known_group``.

    A prediction depends on the features alone. Without any known train holder it is null.
    """
    rows = _with_vector(holders, [signed_log(f) for f in features])
    label = F.array_position(F.array(*map(F.lit, SPEND_GROUPS)), F.col("known_group")).cast("double") - 1
    known = rows.where((F.col("split") == "train") & F.col("known_group").isNotNull())
    known = materialize(known.select("_x", label.alias("_label")))
    if known.isEmpty():
        return holders.withColumn("predicted_group", F.lit(None).cast("string"))
    scored = _fit(known, "_label", "multinomial").transform(rows)
    group = F.element_at(F.array(*map(F.lit, SPEND_GROUPS)), F.col("_class").cast("int") + 1)
    return scored.select(*holders.columns, group.alias("predicted_group"))


def missed_payment_risk(current: DataFrame) -> DataFrame:
    """For each payment checked at the latest date: the ``risk`` that it is missed, and whether it was.

    The model learns from the payments checked at earlier dates. What it knows of a payment
    are the holder's statements before it: the last balance, limit and minimum due, and how
    often the holder had missed a payment until then. ``risk`` is null without earlier payments to
    learn from. Rounded to 8 decimals, so the order in which sums are added does not show.
    """
    w = Window.partitionBy("cust_id").orderBy("cycle_end")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    judged = judged_payments(current, "closing_balance", "credit_limit")
    known = judged.select(
        "cust_id",
        "cycle_end",
        "due",
        "checked",
        "missed",
        F.lag("closing_balance").over(w).alias("balance"),
        F.lag("credit_limit").over(w).alias("limit"),
        F.count_if("checked").over(before).alias("checked_before"),
        F.count_if("missed").over(before).alias("missed_before"),
    )
    inputs = [signed_log("due"), signed_log("balance"), signed_log("limit")]
    inputs += [F.col("missed_before") / (F.col("checked_before") + 1), F.col("missed_before").cast("double")]
    rows = materialize(_with_vector(known.where("checked"), inputs).select("cust_id", "cycle_end", "missed", "_x"))
    latest = rows.agg(F.max("cycle_end")).first()[0]
    target = rows.where(F.col("cycle_end") == F.lit(latest))
    earlier = rows.where(F.col("cycle_end") < F.lit(latest)).select("_x", F.col("missed").cast("double").alias("_label"))
    if earlier.isEmpty():
        return target.select("cust_id", F.lit(None).cast("double").alias("risk"), "missed")
    scored = _fit(earlier, "_label", "binomial").transform(target)
    # A model that never saw a missed payment has one class only.
    risk = F.coalesce(F.get(vector_to_array("_p"), F.lit(1)), F.lit(0.0))
    return scored.select("cust_id", F.round(risk, 8).alias("risk"), "missed")
