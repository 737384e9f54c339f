"""Mix sources to target weights, to the word.

Each source gets a word budget from its weight. Whole passes over the source are
taken as they are; the rest of the budget is fitted as a subset-sum problem over the
source's histogram of document lengths: every length gives its proportional share
of documents, and bounded-knapsack dynamic programming picks lengths for what is
left. Which documents of a length are taken follows a seeded hash order.

Only histograms (one row per source and length) meet in one task. The documents of a
length are ranked in hash buckets whose sizes are summed first, so a source or a
length that holds a third of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardseg.llm.workspace import Workspace
from cardseg.sources.tables import read_table

RANK_BUCKETS = 1024
PLAN_SCHEMA = "source STRING, size LONG, source_size LONG, target DOUBLE, passes LONG, extra LONG"
# Budgets up to this many words are fitted exactly; larger ones shrink to it first.
EXACT_WINDOW = 1 << 14


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Word targets per source from (source, source_size): one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. Together they
    share ``share`` times all words; no target exceeds ``max_repeats`` times its
    source, and what a full source can't take goes to the others by weight. With the
    sources sorted by cap per unit of weight, the level at which the budget is spent
    is the highest (budget left) / (weight left) over the sorted list.
    """
    total = sizes.agg(F.sum("source_size").alias("all_words"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select(
        "source",
        "source_size",
        F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("cap"),
    ).join(F.broadcast(total))  # one row
    fullest_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("all_words") * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max("level").over(Window.partitionBy())
    return levels.select(
        "source", "source_size", F.least(F.col("cap"), F.col("weight") * level).alias("target")
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget`` from below.

    ``lengths`` are distinct and positive; no more than ``counts`` of each are taken.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # int * int // int in Python integers: words times counts can exceed 64 bits.
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= EXACT_WINDOW:
            break
        if lengths[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(lengths[i])
    return taken + _knapsack(lengths, counts - taken, left)


def _knapsack(lengths: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """Bounded subset sum: the counts whose total is the largest reachable one up to ``budget``."""
    reached_by = np.full(budget + 1, -1, dtype=np.int64)  # the item that first reached a sum
    reachable = np.zeros(budget + 1, dtype=bool)
    reachable[0] = True
    items: list[tuple[int, int]] = []  # (position in lengths, documents in the bundle)
    for i in np.argsort(-lengths, kind="stable"):
        length, many = int(lengths[i]), min(int(spare[i]), budget // int(lengths[i]))
        bundle = 1
        while many > 0 and not reachable[budget]:
            k = min(bundle, many)
            step = k * length
            new = np.zeros(budget + 1, dtype=bool)
            new[step:] = reachable[: budget + 1 - step]
            new &= ~reachable
            reached_by[new] = len(items)
            items.append((i, k))
            reachable |= new
            many -= k
            bundle *= 2
        if reachable[budget]:
            break
    chosen = np.zeros(len(lengths), dtype=np.int64)
    at = int(np.flatnonzero(reachable)[-1])
    while at:
        i, k = items[reached_by[at]]
        chosen[i] += k
        at -= k * int(lengths[i])
    return chosen


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and extra documents per length for one source."""
    histogram = histogram.sort_values("size").reset_index(drop=True)
    words = int(histogram["source_size"].iloc[0])
    target = int(round(histogram["target"].iloc[0]))
    passes = target // words if words else 0
    extra = np.zeros(len(histogram), dtype=np.int64)
    filled = histogram["size"].to_numpy() > 0
    if words:
        lengths = histogram["size"].to_numpy()[filled]
        extra[filled] = fit_budget(lengths, histogram["docs"].to_numpy()[filled], target - passes * words)
    return histogram[["source", "size", "source_size", "target"]].assign(passes=passes, extra=extra)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, ``size``, ``source``, ``source_size``, ``target`` and ``copies``.

    ``copies`` (0 to ``max_repeats``) says how often the mix takes the document; a
    source's sizes times copies sum to its target, or as near below it as its lengths
    allow. Reruns with one seed take the same documents.

    A null source is a source of its own and comes last in order. Null, empty and
    blank texts have size 0 and, adding nothing to any budget, are taken once per whole
    pass over their source. Repeated rows are documents of their own. An empty table
    gives an empty table.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sized = work.table(
        "sized",
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("place"),
        ).withColumn("bucket", F.pmod("place", F.lit(RANK_BUCKETS)).cast("int")),
    )
    histogram = sized.groupBy("source", "size").agg(F.count("*").alias("docs"))
    sizes = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    same_source = F.col("h.source").eqNullSafe(F.col("t.source"))
    plan = (
        histogram.alias("h")
        .join(targets.alias("t"), same_source)
        .select("h.*", "t.source_size", "t.target")
        .groupBy("source")
        .applyInPandas(_fit_source, PLAN_SCHEMA)
    )
    # Where each bucket starts in its length's seeded order.
    in_order = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sized.groupBy("source", "size", "bucket")
        .agg(F.count("*").alias("held"))
        .withColumn("start", F.coalesce(F.sum("held").over(in_order), F.lit(0)))
    )
    per_bucket = work.table(
        "per_bucket",
        starts.alias("s")
        .join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("s.size") == F.col("p.size")))
        .select("s.*", "p.source_size", "p.target", "p.passes", "p.extra")
        .drop("held"),
    )
    within = Window.partitionBy("source", "size", "bucket").orderBy("place", "doc_id")
    ranked = sized.withColumn("rank", F.row_number().over(within))
    return (
        ranked.alias("d")
        .join(
            per_bucket.alias("b"),
            F.col("d.source").eqNullSafe(F.col("b.source"))
            & (F.col("d.size") == F.col("b.size"))
            & (F.col("d.bucket") == F.col("b.bucket")),
        )
        .select(
            F.col("d.doc_id").alias("doc_id"),
            F.col("d.size").alias("size"),
            F.col("d.source").alias("source"),
            F.col("b.source_size").alias("source_size"),
            F.col("b.target").alias("target"),
            (F.col("b.passes") + (F.col("b.start") + F.col("d.rank") <= F.col("b.extra")).cast("long")).alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say.

    Rows that share an id, or have none, are taken equally often.
    """
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    joined = docs.alias("d").join(copies.where("copies > 0").alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    repeated = joined.select("d.*", F.explode(F.array_repeat(F.lit(0), F.col("c.copies"))))
    return repeated.select(*[F.col(f"d.`{c}`") for c in docs.columns])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
