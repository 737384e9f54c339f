"""Join documents whose word n-grams are similar, with a MinHash LSH forest.

Every text has a MinHash signature, cut into the strings of several prefix trees. Texts
that share a long prefix in some tree are likely similar; the join starts from whole
strings and shortens the prefix until two texts at the wanted similarity share one with
the target probability. Candidates are then verified on their full n-gram sets.

Copies are collapsed first, so a page delivered a million times is compared once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg.llm.similarity import linked_texts, sketched
from cardseg.llm.words import mix
from cardseg.llm.workspace import Workspace, set_aside
from cardseg.sources.tables import read_table


def prefix_length(similarity: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix at which some tree joins two such texts with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def prefix_names(signature: np.ndarray, trees: int, length: int) -> np.ndarray:
    """A 64-bit name of each text's prefix in each tree."""
    strings = signature.reshape(len(signature), trees, -1)[:, :, :length].astype(np.uint64)
    names = np.broadcast_to(mix(np.arange(1, trees + 1, dtype=np.uint64)), strings.shape[:2])
    for i in range(length):
        names = mix(names + strings[:, :, i])
    return names.view(np.int64)


def join_similar(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    trees: int = 20,
    depth: int = 6,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, ``class_id``, ``n_links`` and ``n_copies``.

    Two texts are linked if the Jaccard similarity of their sets of ``n`` consecutive words
    is at least ``threshold`` (a shorter text has one n-gram: all its words). ``class_id`` is
    the smallest id among all documents linked to this one, also over others, and their
    copies. ``n_links`` counts the different texts linked to this one, ``n_copies`` the other
    rows with the same words.

    Null, empty and wordless texts are similar to nothing: each is its own class. A row with
    a null id has no class and names none. Ids are integers; rows that share an id and differ
    in text are placed by the text each has. An empty table gives an empty table.
    """
    placed = _placed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), n, threshold, trees, depth, recall)
    return placed.select(F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "n_links", "n_copies")


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id and differ in text."""
    return F.xxhash64(F.col(id_col).cast("long"), text_col)


def _placed(docs: DataFrame, n: int, threshold: float, trees: int, depth: int, recall: float) -> DataFrame:
    """(id, key, first, n_links, n_copies) of every row; ``first`` is the id and key of the first row of its class."""
    work = Workspace(docs.sparkSession, "near_duplicates")
    length = prefix_length(threshold, trees, depth, recall)
    texts = docs.select(F.struct(F.col("id").cast("long").alias("id"), _row_key("id", "text").alias("key")).alias("row"), "text")
    sketches = sketched(texts, n, trees * depth, lambda s: prefix_names(s, trees, length), "row", "text")
    sketches = work.table("sketches", sketches.select("id.*", "k1", "k2", "n_bytes", "buckets", "sketch"))
    row = F.when(F.col("id").isNotNull(), F.struct("id", "key"))
    copies = sketches.where("buckets IS NOT NULL").groupBy("k1", "k2").agg(
        F.min(row).alias("first"), (F.count("*") - 1).alias("n_copies")
    )
    copies = work.table("copies", copies.withColumn("key", F.col("first.key")))
    firsts = sketches.join(copies.select("key"), "key", "left_semi").dropDuplicates(["key"])
    firsts = firsts.select(F.col("key").alias("id"), "n_bytes", "buckets", "sketch")
    texts = texts.select(F.col("row.key").alias("id"), "text").dropDuplicates(["id"])
    links = linked_texts(texts, firsts, n, threshold, work).withColumnRenamed("id", "key")
    members = copies.select("key", "first").join(links, "key")
    heads = members.groupBy("class").agg(F.min("first").alias("head"))
    placed = copies.join(members.join(heads, "class").select("key", "head", "n_links"), "key", "left")
    placed = placed.select("k1", "k2", F.coalesce("head", "first").alias("first"), "n_links", "n_copies")
    own = sketches.select("id", "key", "k1", "k2", F.col("buckets").isNull().alias("wordless"))
    return own.join(placed, ["k1", "k2"], "left").select(
        "id",
        "key",
        F.when(F.col("id").isNull(), None).when(F.col("wordless"), row).otherwise(F.col("first")).alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
    )


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first row of each class of near copies: the one with the smallest id.

    Rows that share an id and differ in text are judged one by one; equal ones stay once.
    Rows with a null id all stay.
    """
    placed = _placed(docs.select(F.col("doc_id").alias("id"), "text"), n=5, threshold=0.8, trees=20, depth=6, recall=0.999)
    first = placed.where("first.id = id AND first.key = key").select(F.col("id").alias("doc_id"), F.col("key").alias("row_key"))
    given = set_aside(docs, ["row_key"])
    keyed = given.withColumn("row_key", _row_key("doc_id", "text"))
    kept = keyed.join(first.distinct(), ["doc_id", "row_key"], "left_semi").dropDuplicates(["doc_id", "row_key"])
    return kept.select(*[F.col(f"`{c}`") for c in given.columns]).toDF(*docs.columns).union(docs.where("doc_id IS NULL"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return join_similar(read_table(spark, data_dir, "documents"))
