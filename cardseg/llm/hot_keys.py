"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardseg.llm.workspace import Workspace

MOST_HOT = 1_000


def join_counted(rows: DataFrame, found: DataFrame, keys: list[str], work: Workspace, name: str) -> DataFrame:
    """``rows`` joined with ``found``, which has one row per key and in ``held`` how many of the rows have it.

    A key is hot if it holds over 1/1000 of all rows that ``found`` counts, so there are
    fewer than 1000 such keys at any size. Every task knows these, and their rows stay where
    they are; only the other rows move to the task of their key. ``found`` is written as
    table ``name`` of ``work``, and ``rows`` are read twice: they should be a written table
    too. Null keys match nothing.
    """
    found = work.table(name, found)
    total = found.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    hot = F.col("held") * MOST_HOT > total
    known = F.broadcast(found.where(hot).drop("held"))  # fewer than MOST_HOT rows
    others = rows.join(known.select(*keys), keys, "left_anti")
    return rows.join(known, keys).unionByName(others.join(found.where(~hot).drop("held"), keys))
