"""Phrases whose words belong together, from a weighted word graph.

The text is a walk through a de Bruijn graph: an edge is a run of four words, from the node
of its first three to that of its last three, and weighs as often as it occurs. Only edges
are counted in the text. What flows into a shorter run of words is the weight of the edges
that begin with it, so shorter phrases need no count of their own; where a piece of text
ends, its last words make shorter edges that correct the flow.

Edges are sorted, so those that begin alike are neighbours and share a sum. Each task sends
its edges once, to the task that keeps their first word; edges that begin with a very
frequent word are dealt by their second word as well, and so on, so no word is a hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardseg.llm.similarity import slices
from cardseg.llm.words import EACH_BYTE, Words, byte_values, run_hashes, split_words, text_bytes
from cardseg.llm.workspace import Workspace
from cardseg.sources.tables import read_table

# Words of an edge.
LONGEST = 4
# A word that makes up this share of a corpus is very frequent; there are at most 2,000 of them.
FREQUENT_SHARE = 1 / 2000
# Bytes of text handled at once, and words of it.
SLICE_BYTES = 1 << 22
SLICE_WORDS = 1 << 19

BLANKS = b" \t"
PIECE_ENDS = b".,;:!?\n\v\f\r"
_IN_WORD = byte_values(~np.isin(np.arange(256), list(BLANKS + PIECE_ENDS)))
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def frequent_words(texts: DataFrame, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Hashes of the words that make up at least ``share`` of all words of column ``text``, sorted.

    A word is missed only if it stays below the share in most slices of the text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, most=SLICE_BYTES)):
            hashes, counts = np.unique(split_words(batch.column("text"), _IN_WORD).hashes, return_counts=True)
            often = counts >= share * counts.sum()
            found = pa.array(hashes[often].view(np.int64)), pa.array(counts[often])
            total = pa.array([None], pa.int64()), pa.array([int(counts.sum())])
            for word, n in (found, total):
                yield pa.RecordBatch.from_arrays([word, n], names=["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word LONG, n LONG").groupBy("word").agg(F.sum("n").alias("n"))
    total = counted.where("word IS NULL").select(F.col("n").alias("total"))
    often = counted.where("word IS NOT NULL").join(F.broadcast(total), F.col("n") >= F.col("total") * share)
    return np.sort(np.array([r["word"] for r in often.select("word").collect()], dtype=np.int64).view(np.uint64))


def _edges(
    words: Words,
    linked: np.ndarray,
    text_of: np.ndarray,
    langs: pa.Array,
    lang_hash: np.ndarray,
    frequent: np.ndarray,
    at: int,
    stop: int,
) -> pa.RecordBatch:
    """The distinct edges that start at words ``at`` to ``stop``, with their weights."""
    size = stop - at
    upto = min(stop + LONGEST - 1, len(words.hashes))
    hashes = np.zeros(size + LONGEST - 1, dtype=np.uint64)
    hashes[: upto - at] = words.hashes[at:upto]
    often = np.zeros(len(hashes), dtype=bool)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        often = frequent[place] == hashes
    text = text_of[at:stop]
    # Follow each edge word by word: a hash of it, how far it reaches, and its first word that is not frequent.
    path = run = lang_hash[text]
    reach = np.zeros(size, dtype=np.int8)
    depth = np.zeros(size, dtype=np.int8)
    inside = np.ones(size, dtype=bool)
    for i in range(LONGEST):
        if i:
            following = np.zeros(size, dtype=bool)
            known = linked[at + i - 1 : stop + i - 1]
            following[: len(known)] = known
            inside = inside & following
        path = path * np.uint64(0x9E3779B97F4A7C17) + hashes[i : i + size]
        run = np.where(inside, path, run)
        reach += inside
        depth[inside & (depth == 0) & ~often[i : i + size]] = i + 1
    # Equal edges side by side, those with the same first words near each other.
    place = (hashes[:size] >> np.uint64(42) << np.uint64(42)) | (hashes[1 : size + 1] >> np.uint64(43) << np.uint64(21))
    order = np.argsort(place | (run >> np.uint64(43)))
    run, first = run[order], hashes[order]
    new = np.ones(size, dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (first[1:] != first[:-1]) | (reach[order][1:] != reach[order][:-1])
    starts = np.flatnonzero(new)
    kept = order[starts]
    # The words as strings, lower-cased; a place after the piece's end is null.
    begin, end = words.starts[at:upto], words.ends[at:upto]
    data = words.data[begin[0] : end[-1]]
    strings = pa.LargeStringArray.from_buffers(
        upto - at,
        pa.py_buffer(np.concatenate([[0], np.cumsum(end - begin)])),
        pa.py_buffer(_LOWER[data[_IN_WORD[data] != 0]]),
    )
    nothing, blank, tab, line_break = (pa.scalar(x, pa.large_string()) for x in ("", " ", "\t", "\n"))
    parts = [langs.take(pa.array(text[kept])), line_break]
    for i in range(LONGEST):
        parts.append(strings.take(pa.array(kept + i, mask=reach[kept] <= i)))
        parts.append(pc.if_else(pa.array(depth[kept] == i + 1, mask=reach[kept] <= i), tab, blank))
    edge = pc.binary_join_element_wise(*parts, nothing, null_handling="skip")
    return pa.RecordBatch.from_arrays([edge.cast(pa.string()), pa.array(np.diff(np.append(starts, size)))], names=["edge", "n"])


def graph_edges(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(edge, n) of ``docs`` (lang, lang_hash, text), each slice of text added up.

    ``edge`` is the language, a line break and up to four words, each followed by a blank or,
    if it is the first one that is not very frequent, by a tab. Edges are dealt by what stands
    before the tab.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, most=SLICE_BYTES)):
            words = split_words(batch.column("text"), _IN_WORD)
            if not len(words.hashes):
                continue
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            ended = np.concatenate([[0], np.cumsum(_ENDS_PIECE[words.data], dtype=np.int32)])
            linked = (ended[words.starts[1:]] == ended[words.ends[:-1]]) & (text_of[1:] == text_of[:-1])
            langs = batch.column("lang").cast(pa.large_string())
            lang_hash = batch.column("lang_hash").to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(words.hashes), SLICE_WORDS):
                stop = min(at + SLICE_WORDS, len(words.hashes))
                yield _edges(words, linked, text_of, langs, lang_hash, frequent, at, stop)

    return docs.mapInArrow(run, "edge STRING, n LONG")


def phrase_counts(edges: DataFrame, min_count: int) -> DataFrame:
    """(path, n): what flows into every language and run of up to four words, if at least ``min_count``.

    ``path`` is the language, a line break and the words; the language alone counts its words.
    """

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = text_bytes(batch.column("edge"))
            weight = batch.column("n").to_numpy()
            gaps = np.flatnonzero((data == ord(" ")) | (data == ord("\t")) | (data == ord("\n")))
            tabs = np.cumsum(data[gaps] == ord("\t"))
            gap = np.searchsorted(gaps, offsets)
            for size in range(LONGEST + 1):
                rows = np.flatnonzero(np.diff(gap) > size)
                if not len(rows):
                    continue
                begin, end = offsets[rows], gaps[gap[rows] + size]
                path = run_hashes(EACH_BYTE[data], begin, end)
                # Rows that lack this many words stand before the run that their words begin.
                starts = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
                n = np.add.reduceat(weight[rows], starts)
                # Runs cut by the batch, and those spread over tasks, are added up afterwards.
                first = gap[rows[starts]]
                spread = (tabs[first + size] == tabs[first]) & (size < LONGEST)
                kept = (n >= min_count) | spread
                kept[[0, -1]] = True
                begin, length = begin[starts[kept]], (end - begin)[starts[kept]]
                bounds = np.concatenate([[0], np.cumsum(length)])
                text = data[np.repeat(begin - bounds[:-1], length) + np.arange(bounds[-1])]
                paths = pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(bounds), pa.py_buffer(text))
                yield pa.RecordBatch.from_arrays([paths.cast(pa.string()), pa.array(n[kept])], names=["path", "n"])

    sorted_edges = edges.repartition(F.substring_index("edge", "\t", 1)).sortWithinPartitions("edge")
    counted = (
        sorted_edges.mapInArrow(flows, "path STRING, n LONG")
        .groupBy(F.translate("path", "\t", " ").alias("path"))
        .agg(F.sum("n").alias("n"))
    )
    return counted.where((F.col("n") >= min_count) | ~F.contains("path", F.lit("\n")))


def mine_phrases(
    docs: DataFrame,
    min_count: int = 30,
    top: int = 2000,
    absorbed: float = 0.8,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words belong together.

    Texts are cut into pieces at punctuation and line breaks, and pieces into words at
    blanks; A-Z count as a-z. A phrase occurs ``a`` times, at least ``min_count``. Cut in
    two, its parts occur ``l`` and ``r`` times, and its score is 2,000,000 a / (l + r),
    rounded down: a million if neither part occurs elsewhere. The cut of the lowest score
    counts, the first of equal ones. A phrase goes if a longer one holds it in at least
    ``absorbed`` of its occurrences. ``n`` is the number of words of the language.

    A null language is ``und``. Null, empty and blank texts have no words. Equal scores are
    ordered by ``a``, then by phrase. Repeated rows count as often as they occur. A text of
    any length is read whole. Other columns are ignored; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "phrases")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    # Encoded, a language has neither blanks nor line breaks.
    texts = docs.select(F.url_encode(lang).alias("lang"), F.xxhash64(lang).alias("lang_hash"), F.col(text_col).alias("text"))
    edges = graph_edges(texts, frequent_words(texts))
    counts = work.table("counts", phrase_counts(edges, min_count))
    place = F.instr("path", "\n")
    phrase = F.expr("substring(path, instr(path, '\n') + 1)")
    phrases = counts.where(place > 0).select(
        F.substring_index("path", "\n", 1).alias("lang"), phrase.alias("phrase"), F.split(phrase, " ").alias("words"), "n"
    )
    totals = counts.where(place == 0).select(F.col("path").alias("lang"), "n")

    # Paths that hardly branch are one phrase. Whatever longer phrase holds this one, the phrase
    # longer by one word between them is at least as frequent, so one word more is enough to look at.
    size = F.size("words")
    longer = phrases.where(size > 2).select(
        "lang",
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("inner"),
        "n",
    )
    longer = longer.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("n").alias("longer"))
    percent = F.lit(round(absorbed * 100))
    alone = (
        phrases.where(size > 1)
        .join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * percent))
        .select("lang", "phrase", "words", F.col("n").alias("a"))
    )
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("tail"),
    )
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
        .withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        F.url_decode("lang").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language of the documents whose words belong together most."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
