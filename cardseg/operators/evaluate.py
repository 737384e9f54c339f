"""Holdout evaluation: stable split, label alignment, confusion counts and metrics.

The split is a pure function of the holder id (an md5 threshold), so it does not
change with partitioning or with the other rows. Alignment and the confusion
counts both come from one cross-tabulation of (split, refit cluster, segment),
which is at most 2 * k * k numbers; the driver solves the one-to-one matching on
that small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.functions.columns import seeded_unit32

TRAIN_FRACTION = 0.7
SPLIT_SEED = 6118
METRICS = ("accuracy", "precision", "recall", "f1")


def is_train(key: str | Column = KEY, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """True for train holders: md5('<seed>:<key>') prefix below floor(fraction * 2^32)."""
    threshold = int(fraction * 2**32)
    return seeded_unit32(seed, key) < F.lit(threshold)


def train_test_split(df: DataFrame, key: str = KEY, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    return df.select(key, F.when(is_train(key, fraction, seed), "train").otherwise("test").alias("split"))


def binarize(segment: Column, negative: int = 0) -> Column:
    """Class 0 for the low-spend segment, 1 for every other segment and for null."""
    return F.when(segment == negative, F.lit(0)).otherwise(F.lit(1))


def best_matching(overlap: Sequence[Sequence[int]]) -> list[int]:
    """One-to-one map from rows to columns with the greatest total overlap.

    Ties go to the map whose column list (for rows 0, 1, ...) is lexicographically
    smallest. Exact dynamic programming over subsets of used columns.
    """
    rows = len(overlap)
    cols = len(overlap[0]) if rows else 0
    if rows > cols:
        raise ValueError("more clusters than segments to map them to")

    @lru_cache(maxsize=None)
    def best(i: int, used: int) -> int:
        if i == rows:
            return 0
        return max(overlap[i][s] + best(i + 1, used | (1 << s)) for s in range(cols) if not used & (1 << s))

    out, used = [], 0
    for i in range(rows):
        target = best(i, used)
        for s in range(cols):
            if not used & (1 << s) and overlap[i][s] + best(i + 1, used | (1 << s)) == target:
                out.append(s)
                used |= 1 << s
                break
    return out


def crosstab(df: DataFrame, cols: Sequence[Column]) -> dict[tuple, int]:
    """Counts per distinct combination of small-valued columns, as a driver dict."""
    named = [c.alias(f"_c{i}") for i, c in enumerate(cols)]
    rows = df.groupBy(*named).count().collect()
    return {tuple(r[f"_c{i}"] for i in range(len(cols))): int(r["count"]) for r in rows}


def confusion_counts(cells: dict[tuple, int], mapping: Sequence[int]) -> dict[str, int]:
    """TP/TN/FP/FN on test holders from (split, refit cluster, segment) counts."""
    out = {"tp": 0, "tn": 0, "fp": 0, "fn": 0}
    for (split, refit, segment), n in cells.items():
        if split != "test":
            continue
        label = 0 if segment == 0 else 1
        mapped = mapping[refit] if refit is not None and refit < len(mapping) else None
        pred = 0 if mapped == 0 else 1
        key = {(1, 1): "tp", (0, 0): "tn", (0, 1): "fp", (1, 0): "fn"}[(label, pred)]
        out[key] += n
    return out


def train_overlap(cells: dict[tuple, int], k_refit: int, k_segments: int) -> list[list[int]]:
    table = [[0] * k_segments for _ in range(k_refit)]
    for (split, refit, segment), n in cells.items():
        if split == "train" and refit is not None and segment is not None:
            table[refit][segment] += n
    return table


def metric_columns(tp: Column, tn: Column, fp: Column, fn: Column) -> list[Column]:
    """Accuracy, precision, recall and F1, null on a zero denominator, half-even to 3 places."""
    total = tp + tn + fp + fn
    accuracy = F.try_divide((tp + tn).cast("double"), total.cast("double"))
    precision = F.try_divide(tp.cast("double"), (tp + fp).cast("double"))
    recall = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    f1 = F.try_divide(F.lit(2.0) * precision * recall, precision + recall)
    return [
        F.bround(accuracy, 3).alias("accuracy"),
        F.bround(precision, 3).alias("precision"),
        F.bround(recall, 3).alias("recall"),
        F.bround(f1, 3).alias("f1"),
    ]


def metrics(confusion: DataFrame) -> DataFrame:
    return confusion.select(*metric_columns(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")))


def confusion_frame(spark: SparkSession, counts: dict[str, int], model: str | None = None) -> DataFrame:
    cols = "tp BIGINT, tn BIGINT, fp BIGINT, fn BIGINT"
    row = (counts["tp"], counts["tn"], counts["fp"], counts["fn"])
    if model is not None:
        return spark.createDataFrame([(model, *row)], "model STRING, " + cols)
    return spark.createDataFrame([row], cols)


def holdout_row(spark: SparkSession, model: str, counts: dict[str, int]) -> DataFrame:
    conf = confusion_frame(spark, counts, model)
    return conf.select("model", "tp", "tn", "fp", "fn", *metric_columns(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")))


def compare_models(results: DataFrame) -> DataFrame:
    """Rank models per metric: 1 for the highest value, ties share the lower rank, nulls last."""
    long = results.select(
        "model",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])),
    )
    # One row per model and metric: a handful of rows, so the per-metric window is tiny.
    w = Window.partitionBy("metric")
    ranked = long.withColumn(
        "rank",
        F.when(F.col("value").isNull(), F.count(F.lit(1)).over(w)).otherwise(
            F.rank().over(w.orderBy(F.col("value").desc_nulls_last()))
        ),
    )
    return ranked.select("metric", "model", "value", F.col("rank").cast("int").alias("rank"))
