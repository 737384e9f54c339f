"""A learned quality score for documents.

A document is the average of learned vectors of its words, word pairs, word repeats and
character n-grams (hashed into a fixed number of rows), followed by a softmax over good and bad. The
vectors are trained by stochastic gradient descent on a bounded sample of labelled
documents; scoring covers every whole text, in one pass without a shuffle. For two
classes the trained model folds into one weight per row: one megabyte per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardseg.llm.similarity import slices
from cardseg.llm.words import mix, shingles, split_words
from cardseg.llm.workspace import Workspace, send_package, set_aside
from cardseg.sources.tables import read_table

ROWS = 1 << 18
CHAR_GRAMS = (3, 4, 5)  # of bytes: a letter outside ASCII counts as two or more


class Model(NamedTuple):
    """The log odds of a good document are ``bias`` plus the mean weight of its features."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the rows of all texts, one after the other, and each text's number of them."""
    words = split_words(texts)
    for n in (1, 2):
        hashes, bounds = shingles(words, n)
        yield (mix(hashes + np.uint64(n)) % np.uint64(ROWS)).astype(np.int32), np.diff(bounds)
    # Whether a word repeats the one before it, as junk often does, whatever the word.
    repeats = np.zeros(len(words.hashes), dtype=np.int32)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    repeats[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
    yield repeats, np.diff(words.bounds)
    ends = words.offsets[1:]
    values = (mix(np.arange(256, dtype=np.uint64) + np.uint64(977)) >> np.uint64(32)).astype(np.uint32)[words.data]
    rolled = values
    for n in range(2, max(CHAR_GRAMS) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + values[n - 1 :]
        if n in CHAR_GRAMS:
            inside = np.ones(len(rolled), dtype=bool)
            for back in range(1, n):  # no n-gram reaches into the next text
                last = ends - back
                inside[last[(last >= 0) & (last < len(rolled))]] = False
            mixed = rolled[inside]
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            starts = np.concatenate([[0], np.cumsum(inside)])
            bounds = np.minimum(words.offsets, len(rolled))
            yield (mixed >> np.uint32(14)).astype(np.int32), np.diff(starts[bounds])


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 8, rate: float = 0.25) -> Model:
    """Fit on (rows, counts, label) examples; equal input gives an equal model.

    With no example, or only one label, the score is the same for every text: the share of
    label 1, or one half.
    """
    labels = [label for _, _, label in examples]
    if len(set(labels)) < 2:
        odds = 0.0 if not labels else 6.0 if labels[0] else -6.0
        return Model(np.zeros(ROWS, dtype=np.float32), odds)
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / size, 1 / size, (ROWS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    output[:] = rng.uniform(-0.1, 0.1, output.shape)
    # Both labels weigh the same in sum, so the rarer one is learnt as well.
    weight = {x: len(labels) / (2 * labels.count(x)) for x in (0, 1)}
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            rows, counts, label = examples[i]
            step = rate * (1 - done / steps) * min(weight[label], 4.0)
            done += 1
            if not len(rows):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            hidden = share @ vectors[rows]
            raw = hidden @ output + bias
            chance = np.exp(raw - raw.max())
            error = chance / chance.sum()
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            # Shares are small; their largest one sets the scale, so a text moves by a full step.
            vectors[rows] -= step * (share / share.max())[:, None] * back
    return Model(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Model:
    """Train on up to ``max_examples`` labelled documents, chosen by a hash of their id.

    ``labels`` has (id, 0 or 1); null ids and labels are ignored. The examples' features are
    computed by the tasks, on whole texts; only their counts reach the driver.
    """
    send_package(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(max_examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(whole.num_rows):
                batch = whole.slice(i, 1)
                # Only proportions matter, so the counts of a very long text are scaled to 16 bits.
                rows, counts = np.unique(np.concatenate([r for r, _ in features(batch.column("text"))]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        batch.column("label"),
                        pa.array([rows.astype("<i4").tobytes()]),
                        pa.array([np.ceil(counts / -(-counts.max(initial=1) // 65_535)).astype("<u2").tobytes()]),
                    ],
                    names=["id", "label", "rows", "counts"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = texts.join(F.broadcast(chosen), "id").mapInArrow(  # at most max_examples rows
        count, f"id {id_type}, label INT, rows BINARY, counts BINARY"
    )
    # Written first: the counts then reach the driver one small part at a time.
    work = Workspace(docs.sparkSession, "quality")
    examples = [
        (r["id"], r["label"], np.frombuffer(r["rows"], "<i4"), np.frombuffer(r["counts"], "<u2"))
        for r in work.table("examples", counted).toLocalIterator()
    ]
    work.drop("examples")
    examples.sort(key=lambda e: (e[0], e[1], e[2].tobytes()))
    return train([(rows, counts, label) for _, label, rows, counts in examples])


def score_quality(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``: the chance, 0 to 1, that the whole text is a good document.

    Null and empty texts have no features and get the score of the bias alone. All other
    columns and repeated rows stay; an input column named ``score`` is replaced.
    """
    send_package(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name != "score"]
    names = [f.name for f in kept]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text_col):
                total, number = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
                for rows, counts in features(batch.column(text_col)):
                    sums = np.concatenate([[0.0], np.cumsum(model.weights[rows], dtype=np.float64)])
                    ends = np.cumsum(counts)
                    total += sums[ends] - sums[ends - counts]
                    number += counts
                odds = model.bias + total / np.maximum(number, 1)
                chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [pa.array(chance)], names=[*names, "score"])

    given = docs.select(*[F.col(f"`{c}`") for c in names])
    return given.mapInArrow(score, T.StructType([*kept, T.StructField("score", T.DoubleType())]))


def held_out(id_column: Column) -> Column:
    """The third of all ids that no model is trained on, to measure accuracy with."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fitted_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """The model trained on all labels but the held-out third."""
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on them and ``labels`` takes for good, as they are."""
    scored = score_quality(set_aside(docs, ["score"]), fitted_quality(docs, labels))
    return scored.where("score >= 0.5").drop("score").toDF(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fitted_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
