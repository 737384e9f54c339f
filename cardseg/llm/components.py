"""Connected components of a large graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardseg.llm.workspace import Workspace


def components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until every node points at the smallest one it can reach: a
    node's larger neighbours are tied to its smallest neighbour, then its smaller ones
    are. The number of rounds grows with the logarithm of the longest chain, and the
    edges never grow in number. Minima combine map-side, so a node with very many edges
    is no hot spot. Loops and repeated edges do no harm.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    links = work.table(f"{name}_0", links)
    state, turn = _fingerprint(links), 0
    while state[0]:
        turn += 1
        links = work.table(f"{name}_{turn}", _tie_smaller(_tie_larger(links)))
        work.drop(f"{name}_{turn - 1}")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(links.select("lo", "hi"))
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))


def _tie_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(smallest, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(smallest).distinct()
