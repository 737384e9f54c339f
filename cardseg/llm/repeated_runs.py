"""Runs of words that stand word for word in an earlier document.

A run may begin and end anywhere: inside a line, or several lines apart. Every run of
``size`` words is named by the smallest hash among its shorter runs. Neighbouring runs mostly
share that name, so few names tell which runs can occur twice, and only those are compared.
No repeat of ``size`` words or more is missed: equal runs have equal names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardseg.llm.similarity import slices
from cardseg.llm.words import Words, rolled, split_words
from cardseg.llm.workspace import Workspace


def _runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the text of every run of ``size`` words within one text."""
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return words.bounds[text] + np.arange(len(text)) - before[text], text


def _names(words: Words, size: int, first: np.ndarray) -> np.ndarray:
    """The smallest hash among the runs of half the size in each run."""
    if not len(first):
        return np.empty(0, dtype=np.int64)
    lowest, width, covered = rolled(words.hashes, size // 2), size - size // 2 + 1, 1
    while covered * 2 <= width:
        lowest = np.minimum(lowest[:-covered], lowest[covered:])
        covered *= 2
    return np.minimum(lowest[first], lowest[first + width - covered]).view(np.int64)


def repeated_runs(texts: DataFrame, size: int, work: Workspace) -> DataFrame:
    """(doc, row, starts, held_in) of the ``texts`` (doc, row, text) that repeat runs of ``size`` words.

    ``starts`` are the first words of all runs that a smaller ``doc`` holds too, ``held_in``
    the smallest ``doc`` of each.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = split_words(batch.column("text"))
            first, text = _runs(words, size)
            names = _names(words, size, first)
            new = np.ones(len(names), dtype=bool)
            new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
            at = pa.array(text[new])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(at), batch.column("row").take(at), pa.array(names[new])], names=["doc", "row", "name"]
            )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = split_words(batch.column("text"))
            first, text = _runs(words, size)
            names, ends = _names(words, size, first), np.searchsorted(text, np.arange(batch.num_rows + 1))
            held = [np.isin(names[a:b], n.values.to_numpy()) for a, b, n in zip(ends[:-1], ends[1:], batch.column("names"))]
            held = np.flatnonzero(np.concatenate(held))
            first, text = first[held], text[held]
            runs = rolled(words.hashes, size)[first].view(np.int64)
            starts, at = (first - words.bounds[text]).astype(np.int32), pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(at), batch.column("row").take(at), pa.array(starts), pa.array(runs)],
                names=["doc", "row", "start", "run"],
            )

    def in_several(table: DataFrame, key: str) -> DataFrame:
        return table.groupBy(key).agg(F.min("doc").alias("held_in"), F.max("doc").alias("last")).where("held_in < last")

    names = work.table("run_names", texts.mapInArrow(named, "doc LONG, row LONG, name LONG"))
    held = names.join(in_several(names, "name").select("name"), "name").groupBy("doc", "row").agg(F.collect_set("name").alias("names"))
    held = work.table("held_names", held)
    runs = texts.join(held, ["doc", "row"]).mapInArrow(hashed, "doc LONG, row LONG, start INT, run LONG")
    runs = work.table("runs", runs)
    found = runs.join(in_several(runs, "run"), "run").where("doc > held_in").groupBy("doc", "row")
    found = work.table("repeated_runs", found.agg(F.collect_set("start").alias("starts"), F.collect_set("held_in").alias("held_in")))
    work.drop("run_names", "held_names", "runs")
    return found


def _cut(text: str, starts: np.ndarray, size: int) -> tuple[str, int]:
    """``text`` without the runs, and how many separate stretches they made."""
    words = split_words(pa.array([text]))
    steps = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    gone = np.cumsum(steps)[:-1] > 0
    kept, at = [], 0
    for line in text.encode().split(b"\n"):
        a, b = np.searchsorted(words.starts, [at, at + len(line)])
        own, places = gone[a:b], words.starts[a:b] - at
        at += len(line) + 1
        # A line goes if all its words do; one without words, if it stands within a stretch.
        if own.all() if a < b else 0 < a < len(gone) and gone[a - 1] and gone[a]:
            continue
        parts, done = [], 0
        for first, after in np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2):
            parts.append(line[done : places[first]])
            done = places[after] if after < len(own) else len(line)
        rest = b"".join(parts) + line[done:]
        kept.append(rest.rstrip() if parts and done == len(line) else rest)
    return b"\n".join(kept).decode(), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def without_runs(text: Column, starts: Column, size: int) -> Column:
    """A struct of ``text`` without the runs of ``size`` words at ``starts``, and ``n_runs``; null without starts.

    A line that loses all its words goes whole. Elsewhere a run goes with what separates it
    from the next word, and the line breaks stay.
    """

    @F.pandas_udf("text STRING, n_runs LONG")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if s is None else _cut(t, np.asarray(s), size) for t, s in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["text", "n_runs"])

    return cut(F.when(starts.isNotNull(), text), starts)
