"""Drop passages that repeat, exactly or nearly, across documents.

A passage is a paragraph: a line of a text. Each gets a MinHash signature cut into
bands; paragraphs that collide in a band are joined, verified by the exact Jaccard
similarity of their word n-grams, and clustered. A cluster that reaches several documents
stays only in the first one.

What then still repeats word for word, inside longer paragraphs or over line breaks, is found
as runs of words (see ``repeated_runs``) and cut out of all documents but the first.

Exact copies are collapsed before any comparison, so a notice that stands in a third of
all documents is compared once. Until then paragraphs are known by their hashes and
signatures; only the texts of those that collide are read again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg.llm.near_duplicates import prefix_names
from cardseg.llm.repeated_runs import repeated_runs, without_runs
from cardseg.llm.similarity import linked_texts, sketched
from cardseg.llm.workspace import Workspace
from cardseg.sources.tables import read_table

SIGNATURE = 64


def tuned_bands(similarity: float, recall: float, size: int = SIGNATURE) -> tuple[int, int]:
    """(bands, rows): the longest bands, and the fewest of them, that catch a pair with probability ``recall``."""
    for rows in range(size, 0, -1):
        for bands in range(1, size // rows + 1):
            if 1 - (1 - similarity**rows) ** bands >= recall:
                return bands, rows
    return size, 1


def _banded(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    return prefix_names(signature[:, : bands * rows], bands, rows)


def _without_lines(text: Column) -> Column:
    """``text`` without the lines whose positions the column ``dropped`` lists."""
    lines = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    return F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_run: int = 50,
) -> DataFrame:
    """``docs`` without repeated passages, plus ``n_dropped`` and ``kept_in``.

    Paragraphs (lines) of at least ``min_words`` words are compared; two match if the Jaccard
    similarity of their sets of ``n`` consecutive words is at least ``threshold``. Of each
    cluster of matching paragraphs, all in the smallest document id stay, those in other
    documents go. From what is left, runs of at least ``min_run`` words that a smaller document
    id holds too are cut, wherever they begin and end. ``n_dropped`` counts the paragraphs and
    cuts, and ``kept_in`` lists, sorted, the smallest ids of documents that hold them.

    Other shorter paragraphs and null or empty texts stay as they are. Rows with a null id keep
    everything and count for no other row. Rows that share an id are one document. An empty
    table gives an empty table. Input columns named like the added ones are replaced.
    """
    work = Workspace(docs.sparkSession, "passage_dedup")
    text = F.col(f"`{text_col}`")
    lines = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc"), F.xxhash64(text).alias("row"), F.posexplode(F.split(text, "\n", -1))
    ).toDF("doc", "row", "pos", "text")
    # A paragraph of that many words has at least a separator between every two of them.
    lines = lines.where((F.length("text") >= 2 * min_words - 1) & F.col("doc").isNotNull())
    bands, rows = tuned_bands(threshold, recall)
    lines = lines.select("doc", "row", "pos", F.xxhash64("text").alias("line"), "text")
    place = F.struct("doc", "row", "pos", "line").alias("place")
    passages = sketched(lines.select(place, "text"), n, SIGNATURE, lambda s: _banded(s, bands, rows), "place", "text", min_words)
    passages = work.table("passages", passages.where("buckets IS NOT NULL").select("id.*", "n_bytes", "buckets", "sketch"))
    distinct = passages.select(F.col("line").alias("id"), "n_bytes", "buckets", "sketch").dropDuplicates(["id"])
    distinct = work.table("distinct", distinct)
    places = work.table("places", passages.select("doc", "row", "pos", "line"))
    work.drop("passages")
    texts = lines.select(F.col("line").alias("id"), "text")
    links = linked_texts(texts, distinct, n, threshold, work, repeated=True)
    clusters = work.table("clusters", links.select(F.col("id").alias("line"), "class"))
    found = places.join(clusters, "line", "left")
    found = found.select("doc", "row", "pos", F.coalesce("class", "line").alias("class"))
    repeated = found.groupBy("class").agg(F.min("doc").alias("kept_in"), F.max("doc").alias("last")).where("kept_in < last")
    dropped = (
        found.join(repeated, "class")
        .where("doc != kept_in")
        .groupBy("doc", "row")
        .agg(F.collect_set("pos").alias("dropped"), F.collect_set("kept_in").alias("kept_in"))
    )
    dropped = work.table("dropped", dropped)
    work.drop("distinct", "places", "clusters", "verified")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.xxhash64(text).alias("row"), text.alias("text"))
    texts = texts.where((F.length("text") >= 2 * min_run - 1) & F.col("doc").isNotNull())
    texts = texts.join(dropped, ["doc", "row"], "left").select("doc", "row", _without_lines(F.col("text")).alias("text"))
    repeats = dropped.join(repeated_runs(texts, min_run, work), ["doc", "row"], "full")
    others = [c for c in docs.columns if c not in ("n_dropped", "kept_in")]
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("given"),
        F.col(f"`{id_col}`").cast("long").alias("doc"),
        F.xxhash64(text).alias("row"),
    )
    joined = keyed.join(repeats, ["doc", "row"], "left").withColumn("left", _without_lines(F.col("given")[text_col]))
    joined = joined.withColumn("cut", without_runs(F.col("left"), F.col("starts"), min_run))
    none = F.array().cast("array<long>")
    return joined.select(
        *[(F.coalesce("cut.text", "left") if c == text_col else F.col("given")[c]).alias(c) for c in others],
        (F.coalesce(F.size("dropped"), F.lit(0)) + F.coalesce("cut.n_runs", F.lit(0))).cast("long").alias("n_dropped"),
        F.sort_array(F.array_union(F.coalesce("kept_in", none), F.coalesce("held_in", none))).alias("kept_in"),
    )


def repeated_passages_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds, exactly or nearly."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs)
