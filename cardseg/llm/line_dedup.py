"""Drop lines that repeat across documents.

Headers, licence notes and menu lines occur in thousands of documents. Every line
is normalised (white space stripped at both ends, A-Z lower-cased) and hashed; a
line found in several documents stays only in the document with the smallest id.

Only hashes, ids and positions are shuffled to find the repeats. Counts combine map-side,
and lines that very many documents hold are known to every task, so one line in a third of
all documents is no hot spot. The text itself moves at most once, when the dropped
positions join it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg.llm.hot_keys import join_counted
from cardseg.llm.workspace import Workspace
from cardseg.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z lower-cased (other letters stay)."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.length(trimmed) == F.octet_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )


def _hashed(docs: DataFrame, id_col: str, text_col: str, row: Column | None = None) -> DataFrame:
    """``docs`` reduced to its id, a hash of its text (rows may share an id), its lines and ``row``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    columns = [
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        F.split(text, "\n", -1).alias("lines"),
    ]
    return docs.select(*columns, *([] if row is None else [row.alias("row")]))


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 10,
    min_docs: int = 2,
) -> DataFrame:
    """``docs`` with repeated lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_length`` characters and occurs in at least
    ``min_docs`` documents is dropped everywhere but in the smallest id holding it
    (there, all its occurrences stay). The other lines keep their order and bytes.

    A null or empty text is one empty line. Rows with a null id keep all their lines
    and count for no other row. Rows that share an id are one document: a line they
    share is no repeat, and each row keeps its own text. An empty table gives an empty
    table. Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    work = Workspace(docs.sparkSession, "line_dedup")
    exploded = _hashed(docs, id_col, text_col).where(F.col("id").isNotNull())
    exploded = exploded.select("id", "text_hash", F.posexplode("lines").alias("pos", "line"))
    exploded = exploded.select("id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
    # Two hashes under different seeds: 128 bits keep distinct lines apart at any corpus size.
    lines = exploded.where(F.length("key") >= min_length).select(
        "id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )
    lines = work.table("lines", lines)
    repeated = (
        lines.groupBy("h1", "h2")
        .agg(F.min("id").alias("first_id"), F.count_distinct("id").alias("n_docs"), F.count("*").alias("held"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "first_id", "held")
    )
    dropped = (
        join_counted(lines, repeated, ["h1", "h2"], work, "repeated")
        .where(F.col("id") != F.col("first_id"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    rows = _hashed(docs, id_col, text_col, F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    joined = rows.join(dropped, ["id", "text_hash"], "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    )
    added = ("n_lines", "n_dropped")
    return joined.select(
        *[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in added],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents hold: counts and a digest of the kept text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same result in SQL.
REPEATED_LINES_DROPPED_SQL = r"""
WITH lines AS (
  SELECT doc_id, pos, line,
         translate(trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
               generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
        FROM documents)
), repeated AS (
  SELECT key, min(doc_id) AS first_id FROM lines
  WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), judged AS (
  SELECT l.doc_id, l.pos, l.line, r.key IS NOT NULL AND l.doc_id <> r.first_id AS gone
  FROM lines l LEFT JOIN repeated r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
