"""How far the sources of a language differ in their words.

Every source is compared with every other one of its language, word by word. Most words
are rare and have the same few counts in most sources, so the comparison works on runs:
the vocabulary is ordered so that equal counts stand together, each source's counts become
runs of equal values, and two sources are compared once for each stretch on which both
stay the same, times its length.

The vocabulary is dealt in blocks, and each block is compared in a task of its own. All
figures are integers, so sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardseg.llm.similarity import slices
from cardseg.llm.words import byte_values, split_words, word_bytes
from cardseg.llm.workspace import Workspace
from cardseg.sources.tables import read_table

SLICE_BYTES = 1 << 22
# Counts (words times sources) of one block of the vocabulary.
BLOCK_COUNTS = 1 << 20
# Shares are whole numbers of this part.
UNIT = 1_000_000_000

_LETTERS = byte_values(word_bytes(digits=False))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents that hold the term, per slice of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, most=SLICE_BYTES)):
            words = split_words(batch.column("text"), _LETTERS)
            if not len(words.hashes):
                continue
            held = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            groups, group_of = np.unique(batch.column("place").to_numpy(), return_inverse=True)
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            # Words side by side that are equal and of one group; within them, in text order.
            key = words.hashes + group_of[text_of].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            order = np.argsort(key, kind="stable")
            key, text = key[order], text_of[order]
            new = np.concatenate([[True], key[1:] != key[:-1]])
            starts = np.flatnonzero(new)
            other_text = new | np.concatenate([[True], text[1:] != text[:-1]])
            first = order[starts]
            begin, length = words.starts[first], (words.ends - words.starts)[first]
            bounds = np.concatenate([[0], np.cumsum(length)])
            data = _LOWER[words.data[np.repeat(begin - bounds[:-1], length) + np.arange(bounds[-1])]]
            terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(data))
            group = held.take(pa.array(text_of[first]))
            yield pa.RecordBatch.from_arrays(
                [
                    group.field("lang"),
                    group.field("source"),
                    terms.cast(pa.string()),
                    pa.array(np.diff(np.append(starts, len(key)))),
                    pa.array(np.add.reduceat(other_text.astype(np.int64), starts)),
                ],
                names=["lang", "source", "term", "n", "docs"],
            )

    placed = docs.select("lang", "source", "text", F.xxhash64("lang", "source").alias("place"))
    return placed.mapInArrow(count, "lang STRING, source STRING, term STRING, n LONG, docs LONG")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), three digits at a time so that no product passes 64 bits."""
    left, result = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        left = left * 1000
        result = result * 1000 + left // total
        left = left % total
    return result + 1


def _share(count: Column, total: Column) -> Column:
    return F.call_function("div", (count.cast("decimal(20,0)") + 1) * F.lit(UNIT), total).cast("long") + 1


def pair_sums(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """result[p, q]: floor((p - q)^2 / q), summed over the words, for the shares of each two sources.

    ``counts`` has a row per word and a column per source; ``totals`` are what the sources'
    counts are divided by.
    """
    n_words, n_sources = counts.shape
    result = np.zeros((n_sources, n_sources), dtype=np.int64)
    if not n_words:
        return result
    # The sources with the fewest words first: their runs are the longest.
    columns = np.argsort(np.count_nonzero(counts, axis=0), kind="stable")
    ordered = counts[np.lexsort(counts.T[columns[::-1]])]
    changes = ordered[1:] != ordered[:-1]
    runs = [np.concatenate([[0], np.flatnonzero(changes[:, s]) + 1]) for s in range(n_sources)]
    values = [shares(ordered[run, s], int(totals[s])) for s, run in enumerate(runs)]
    for a in range(n_sources):
        for b in range(a):
            cuts = np.union1d(runs[a], runs[b])
            length = np.diff(np.append(cuts, n_words))
            p = values[a][np.searchsorted(runs[a], cuts, "right") - 1]
            q = values[b][np.searchsorted(runs[b], cuts, "right") - 1]
            square = (p - q) ** 2
            result[a, b] = (square // q * length).sum()
            result[b, a] = (square // p * length).sum()
    return result


def compare_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top: int = 200,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs, from which others and in which words.

    Words are runs of letters (all non-ASCII characters count as such), A-Z as a-z; a
    language keeps those in at least ``min_docs`` of its documents. A source gives every
    kept word the share p = 1 + floor(10^9 (count + 1) / (N + V)), where N are its
    occurrences of kept words and V is their number; (p - q)^2 / q, rounded down, is how far
    it is from another share q.

    In part ``pair``, ``item`` is each other source of the language and ``value`` the sum
    over all kept words. In part ``term``, ``item`` is a word that the source uses more
    than the whole language does, and ``value`` how far it is from there; the first ``top``
    are given. Equal values are ranked by item.

    Null languages, sources and texts are empty strings. A source without words is
    compared as one whose counts are all zero; a language without kept words gives values
    of 0. Repeated rows are documents of their own. Texts of any length are read whole.
    Other columns are ignored. An empty table gives an empty table.
    """
    work = Workspace(docs.sparkSession, "divergence")
    plain = docs.select(
        *[
            F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
            for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))
        ]
    )
    counted = work.table(
        "counted",
        term_counts(plain).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
    )
    kept = work.table(
        "kept",
        counted.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs)
        .drop("docs"),
    )
    counts = work.table("counts", counted.drop("docs").join(kept, ["lang", "term"]))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = (
        plain.select("lang", "source")
        .distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(vocabulary, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
    )
    per_lang = sources.groupBy("lang").agg(F.count("*").alias("sources"))
    blocks = F.ceil(F.col("terms") * F.col("sources") / BLOCK_COUNTS)
    sources = work.table(
        "sources",
        sources.join(per_lang, "lang").select(
            "lang",
            "source",
            (F.col("total") + F.col("terms")).alias("total"),
            (F.col("lang_total") + F.col("terms")).alias("lang_total"),
            F.greatest(F.lit(1), blocks).cast("int").alias("blocks"),
        ),
    )

    def compare(key: tuple, block: pa.Table) -> pa.Table:
        """All pairs of sources on one block of the vocabulary."""
        block = block.combine_chunks()
        source = block.column("source").combine_chunks().dictionary_encode()
        word = block.column("term").combine_chunks().dictionary_encode()
        names, column = source.dictionary, source.indices.to_numpy()
        row = word.indices.fill_null(-1).to_numpy()
        counts = np.zeros((len(word.dictionary), len(names)), dtype=np.int64)
        counts[row[row >= 0], column[row >= 0]] = block.column("n").to_numpy()[row >= 0]
        totals = np.ones(len(names), dtype=np.int64)
        totals[column] = block.column("total").to_numpy()
        sums = pair_sums(counts, totals)
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = pa.array([key[0].as_py()] * len(a), pa.string())
        return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": sums[a, b]})

    # Every source takes part in every block, whether or not it has words there.
    cells = counts.join(sources, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "total", "term", "n"
    )
    present = sources.select(
        "lang",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        "source",
        "total",
        F.lit(None).cast("string").alias("term"),
        F.lit(0).cast("long").alias("n"),
    )
    pairs = (
        cells.union(present)
        .groupBy("lang", "block")
        .applyInArrow(compare, "lang STRING, source STRING, item STRING, value LONG")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    p, q = F.col("p"), F.col("q")
    terms = (
        counts.join(sources, ["lang", "source"])
        .select(
            "lang",
            "source",
            F.col("term").alias("item"),
            _share(F.col("n"), F.col("total")).alias("p"),
            _share(F.col("lang_n"), F.col("lang_total")).alias("q"),
        )
        .where(p > q)
        .select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), q).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        for name, part in (("pair", pairs), ("term", terms))
    ]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source of the documents is from the others of its language, and by which words."""
    return compare_sources(read_table(spark, data_dir, "documents"))
