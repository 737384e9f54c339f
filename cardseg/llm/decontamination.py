"""Find benchmark passages in a corpus and take them out.

A language model that has read its test items scores too well on them. The test items
are put into one generalised suffix automaton over words. Each document streams through
it word by word, so the longest run shared with any item is known at every word; runs
as long as a window mark their words as hit.

The automaton goes to every task, so its size is bounded: larger item sets are split,
and each split is one more pass over the documents. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardseg.llm.similarity import slices
from cardseg.llm.words import Words, split_words
from cardseg.llm.workspace import Workspace, set_aside
from cardseg.sources.tables import read_table

# Item bytes in one automaton: about 100 MB of memory in a task.
AUTOMATON_BYTES = 1 << 20


class Automaton:
    """Suffix automaton of the items' word sequences, with the items each state occurs in."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.following: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Items by the state that holds their windows; whole items shorter than a window by length.
        self.held_by: list[set[str] | None] = [None] * len(self.link)
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for item, words in items:
            state = 0
            for word in words:
                state = self.following[state][word]
                at = state
                while at > 0 and self.length[at] >= window and item not in (self.held_by[at] or ()):
                    self.held_by[at] = (self.held_by[at] or set()) | {item}
                    at = self.link[at]
            if 0 < len(words) < window:
                self.whole.setdefault(state, []).append((len(words), item))
        self.shortest = min((min(len(w), window) for _, w in items if w), default=window)

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` after state ``last``; the state of the longer sequence."""
        known = self.following[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at != -1 and word not in self.following[at]:
            self.following[at][word] = new
            at = self.link[at]
        if at != -1:
            known = self.following[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter sequences of state ``known`` a state of their own."""
        own = self._state(dict(self.following[known]), self.length[at] + 1, self.link[known])
        self.link[known] = own
        while at != -1 and self.following[at].get(word) == known:
            self.following[at][word] = own
            at = self.link[at]
        return own

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, items) of every item window in ``words``."""
        following, link, length, window = self.following, self.link, self.length, self.window
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            if matched >= window:
                holder = state
                while length[link[holder]] >= window:
                    holder = link[holder]
                yield i + 1 - window, i + 1, self.held_by[holder] or set()
            if self.whole:
                at = state
                while at > 0:
                    for n, item in self.whole.get(at, ()):
                        if n <= matched:
                            yield i + 1 - n, i + 1, {item}
                    at = link[at]


class Benchmark(NamedTuple):
    """The automaton and the sorted hashes of its words; a word's place is its number."""

    automaton: Automaton
    vocabulary: np.ndarray
    marked: np.ndarray  # which low 16 bits occur in the vocabulary

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> Benchmark:
        words = split_words(pa.array([text for _, text in items], pa.string()))
        vocabulary = np.unique(words.hashes)
        marked = np.zeros(1 << 16, dtype=bool)
        marked[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
        numbers = np.searchsorted(vocabulary, words.hashes).tolist()
        spans = zip(words.bounds[:-1], words.bounds[1:])
        return cls(Automaton([(i, numbers[a:b]) for (i, _), (a, b) in zip(items, spans)], window), vocabulary, marked)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 where no item has it."""
        numbers = np.full(len(hashes), -1, dtype=np.int64)
        maybe = np.flatnonzero(self.marked[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        if len(maybe) and len(self.vocabulary):
            found = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
            same = self.vocabulary[found] == hashes[maybe]
            numbers[maybe[same]] = found[same]
        return numbers

    def find(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in an item window, and the items found per text."""
        hit = np.zeros(len(words.hashes), dtype=bool)
        items: dict[int, set[str]] = {}
        numbers = self.numbers(words.hashes)
        # Only runs of item words within one text can hold a window.
        known = np.zeros(len(numbers) + 2, dtype=bool)
        known[1:-1] = numbers >= 0
        opens, closes = known[1:-1] & ~known[:-2], known[1:-1] & ~known[2:]
        inner = words.bounds[(words.bounds > 0) & (words.bounds < len(numbers))]
        opens[inner] = known[1:-1][inner]
        closes[inner - 1] = known[1:-1][inner - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = ends - starts >= self.automaton.shortest
        texts = np.searchsorted(words.bounds, starts[long], "right") - 1
        for text, a, b in zip(texts.tolist(), starts[long].tolist(), ends[long].tolist()):
            for start, end, found in self.automaton.matches(numbers[a:b].tolist()):
                hit[a + start : a + end] = True
                items.setdefault(text, set()).update(found)
        return hit, items


def _without(words: Words, text: int, hit: np.ndarray) -> str:
    """The text without its hit words and what stands between them."""
    a, b = words.bounds[text], words.bounds[text + 1]
    keep = np.ones(words.offsets[text + 1] - words.offsets[text], dtype=bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
    for start, end in zip(edges[::2], edges[1::2]):
        keep[words.starts[a + start] - words.offsets[text] : words.ends[a + end - 1] - words.offsets[text]] = False
    return words.data[words.offsets[text] : words.offsets[text + 1]][keep].tobytes().decode()


def mark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    carry: list[str] | None = None,
    cut: bool = False,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``found_items`` (sorted ids) and ``contaminated``.

    A window is any ``window`` consecutive words of an item; a shorter item is one
    window. A document word inside an occurrence of a window is hit. A document is
    contaminated when hit words make up at least ``max_coverage`` of its words. With
    ``cut``, contaminated texts lose their hit passages.

    ``carry`` names the input columns to return (all by default). Null and empty texts
    have no words and are clean. Items without words match nothing; items of equal id
    count once, and an item with a null id is named by the empty string. Input columns
    named like the added ones are replaced. No items or no documents: nothing is hit.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    items = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    splits = 1 + size // AUTOMATON_BYTES
    added = T.StructType.fromDDL("n_words LONG, n_hit LONG, found_items ARRAY<STRING>, contaminated BOOLEAN, hit_words BINARY")
    names = set(added.fieldNames())
    kept = [f for f in docs.schema.fields if f.name not in names]
    carry = [c for c in (carry or docs.columns) if c not in names]
    marked = docs.select(*[F.col(f"`{f.name}`") for f in kept])
    for split in range(splits):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(splits)) == split).collect()
        benchmark = Benchmark.of([(r["id"], r["text"]) for r in part], window)
        last = split == splits - 1
        fields = [f for f in kept if not last or f.name in carry] + added.fields[: -1 if last else None]
        run = _marker(benchmark, text_col, [f.name for f in fields], max_coverage, cut and last)
        marked = marked.mapInArrow(run, T.StructType(fields))
        if not last:
            marked = work.table(f"pass_{split}", marked)
    return marked.select(*[F.col(f"`{c}`") for c in carry], *added.fieldNames()[:-1])


def _marker(benchmark: Benchmark, text_col: str, columns: list[str], max_coverage: float, cut: bool):
    limit = Fraction(str(max_coverage))  # exact where a document lies on the limit

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col)):
            words = split_words(batch.column(text_col))
            hit, items = benchmark.find(words)
            if "hit_words" in batch.schema.names:  # what earlier passes found
                packed = batch.column("hit_words").to_pylist()
                for i, (bits, found) in enumerate(zip(packed, batch.column("found_items").to_pylist())):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    hit[a:b] |= np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=b - a).astype(bool)
                    items.setdefault(i, set()).update(found)
            n_words = np.diff(words.bounds)
            n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.bounds])
            contaminated = (n_hit > 0) & (n_hit * limit.denominator >= limit.numerator * n_words)
            made = {
                "n_words": pa.array(n_words, pa.int64()),
                "n_hit": pa.array(n_hit, pa.int64()),
                "found_items": pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string())),
                "contaminated": pa.array(contaminated),
            }
            if "hit_words" in columns:
                bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                made["hit_words"] = pa.array(bits, pa.binary())
            if cut and contaminated.any():
                texts = batch.column(text_col).to_pylist()
                for i in np.flatnonzero(contaminated):
                    texts[i] = _without(words, i, hit)
                made[text_col] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in columns], names=columns)

    return mark


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no benchmark item contaminates, as they are."""
    added = ["n_words", "n_hit", "found_items", "contaminated", "hit_words"]
    marked = mark_passages(set_aside(docs, added), items).where("NOT contaminated")
    return marked.drop(*added).toDF(*docs.columns)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found, and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_passages(docs, read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
