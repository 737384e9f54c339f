"""Approximate nearest neighbours of vectors by inner product, with a hash-prefix forest.

Every vector gets a long hash string per tree: the sides of random planes it lies on. A
tree is the sorted array of these strings. A query descends in all trees to the longest
prefix that it shares with any vector, and then ascends in all of them at once, to shorter
prefixes, until it has enough candidates, whose exact inner products decide.

The vectors are dealt into blocks, each with a forest of its own, and every block of
queries visits every block of vectors. How many candidates are enough is measured: on a
bounded sample, the smallest number that finds the wanted share of true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardseg.llm.workspace import Workspace
from cardseg.sources.tables import read_table

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
BITS = 24


class Forest:
    """Sorted hash strings of ``vectors`` in each tree."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self.vectors = vectors
        rng = np.random.default_rng(11)
        self.planes = rng.standard_normal((vectors.shape[1] + 1, trees * BITS)).astype(np.float32)
        # One more dimension gives all vectors the same length: the smallest angle to a
        # query then is the largest inner product.
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        hashes = self._hashes(np.column_stack([vectors, rest]))
        self.order = np.argsort(hashes, axis=0, kind="stable").T
        self.sorted = np.sort(hashes, axis=0).T.copy()

    def _hashes(self, rows: np.ndarray) -> np.ndarray:
        scale = np.abs(rows).max(1, keepdims=True)  # huge or tiny vectors hash as well as others
        sides = (rows / np.where(scale > 0, scale, 1)).astype(np.float32) @ self.planes > 0
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return sides.reshape(len(rows), -1, BITS) @ weights

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, the vectors with the longest common prefixes, ``enough`` entries at least."""
        hashes = self._hashes(np.column_stack([queries, np.zeros(len(queries))]))
        trees = range(len(self.sorted))
        starts, ends = np.zeros((2, len(queries), len(self.sorted)), dtype=np.int64)
        open_ones = np.arange(len(queries))
        for dropped in range(BITS + 1):  # all trees ascend together, one bit at a time
            low = (hashes[open_ones] >> dropped) << dropped
            for t in trees:
                starts[open_ones, t] = np.searchsorted(self.sorted[t], low[:, t])
                ends[open_ones, t] = np.searchsorted(self.sorted[t], low[:, t] + (1 << dropped))
            open_ones = open_ones[(ends - starts)[open_ones].sum(1) < enough]
            if not len(open_ones):
                break
        seen = np.zeros(len(self.vectors), dtype=bool)
        for a, b in zip(starts, ends):
            seen[:] = False
            for t in trees:
                seen[self.order[t, a[t] : b[t]]] = True
            yield np.flatnonzero(seen)

    def nearest(self, queries: np.ndarray, enough: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, positions and inner products of at least ``k`` best candidates, with all ties."""
        for query, found in zip(queries.astype(np.float64), self.candidates(queries, enough)):
            rows = self.vectors[found]
            if len(found) > 4 * k:
                # A rough product leaves a few; its error is far below the margin.
                with np.errstate(over="ignore", invalid="ignore"):
                    rough = rows @ query.astype(np.float32)
                    margin = 1e-4 * np.sqrt((query**2).sum()) * np.sqrt((rows.astype(np.float64) ** 2).sum(1).max())
                    cut = np.partition(rough, len(rough) - k)[len(rough) - k] - margin
                if np.isfinite(cut):
                    found, rows = found[rough >= cut], rows[rough >= cut]
            yield found, (rows.astype(np.float64) * query).sum(1)


def enough_candidates(vectors: np.ndarray, trees: int, k: int, recall: float) -> float:
    """The entries to look at, as a share of the vectors, to find ``recall`` of the true neighbours."""
    forest, queries = Forest(vectors, trees), vectors[:100]
    products = queries @ vectors.T
    best = np.argpartition(-products, min(k, len(vectors) - 1), axis=1)[:, : k + 1]
    share = 1 / 64
    while share < trees:
        found = forest.candidates(queries, int(share * len(vectors)) + k + 1)
        hits = sum(np.isin(b, f).mean() for b, f in zip(best, found)) / len(queries)
        if hits >= recall:
            break
        share *= 1.25
    return share


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    trees: int = 24,
    recall: float = 0.95,
    sample: int = 8_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` nearest among ``vectors``, nearest first.

    Nearness is the inner product in double precision; ties go to the smaller id. A row is
    no neighbour of a query with its own id. Vectors that are null, all zero, or hold a null
    or non-finite component take no part, nor do null ids. Vectors of another length than a
    query's are none of its candidates. Fewer than ``k`` candidates are all returned; equal
    rows are returned once.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    clean = lambda df: df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length")
    )
    index, asked = clean(vectors).distinct(), clean(queries).distinct()
    sampled = index.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()  # at most ``sample`` vectors
    if len(sampled):
        commonest = sampled["length"].mode()[0]
        taken = np.stack(sampled.loc[sampled["length"] == commonest, "vector"]).astype(np.float32)
        share = enough_candidates(taken, trees, k, recall)
    else:
        share = 1.0
    blocks = 1 + index.count() // BLOCK_VECTORS
    parts = 1 + asked.count() // BLOCK_QUERIES
    index = index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        result = []
        if len(rows) and len(wanted):
            rows = rows.sort_values("id", kind="stable")
            ids, forest = rows["id"].to_numpy(), Forest(np.stack(rows["vector"]).astype(np.float32), trees)
            enough = int(share * len(ids)) + k + 1
            for query, (found, scores) in zip(wanted["id"], forest.nearest(np.stack(wanted["vector"]), enough, k + 1)):
                other = ids[found] != query
                found, scores = ids[found][other], scores[other]
                best = np.lexsort((found, -scores))[:k]
                result.append(pd.DataFrame({"query_id": query, "id": found[best], "score": scores[best]}))
        return pd.concat(result) if result else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["block", "part", "length"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id LONG, id LONG, score DOUBLE")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return work.table("found", ranked.select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
