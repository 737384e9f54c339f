"""Joins and components with keys that hold a large part of all rows."""

import random

import pytest
from pyspark.sql import functions as F

from cardseg.llm import hot_keys
from cardseg.llm.components import components
from cardseg.llm.hot_keys import join_counted
from cardseg.llm.workspace import Workspace


@pytest.mark.parametrize("most", [1_000, 4])
def test_join_finds_what_a_plain_join_finds(spark, monkeypatch, most):
    monkeypatch.setattr(hot_keys, "MOST_HOT", most)
    rows = [(7 if i % 3 else i % 40, i) for i in range(3_000)] + [(None, 1)]
    rows = spark.createDataFrame(rows, "key LONG, value LONG")
    found = rows.groupBy("key").agg(F.min("value").alias("least"), F.count("*").alias("held")).where("key != 5")
    got = join_counted(rows, found, ["key"], Workspace(spark, "test"), "found")
    want = rows.join(found.drop("held"), "key")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert join_counted(rows, found.limit(0), ["key"], Workspace(spark, "test"), "found").count() == 0


def test_rows_of_a_hot_key_are_not_sent_to_one_task(spark):
    rows = Workspace(spark, "test").table("rows", spark.range(30_000).selectExpr("IF(id % 3 = 0, 1, id) AS key", "id AS value"))
    found = rows.groupBy("key").agg(F.min("value").alias("least"), F.count("*").alias("held"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.adaptive.coalescePartitions.enabled": False}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = join_counted(rows, found, ["key"], Workspace(spark, "test"), "found")
        held = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(r["count"] for r in held) == 30_000 and max(r["count"] for r in held) < 10_000


def test_components_of_stars_and_chains(spark):
    rng = random.Random(5)
    edges = [(900, i) for i in range(300)] + [(1_000, 1_000 + i) for i in range(300)]  # hubs with the largest and smallest id
    edges += [(2_000 + i, 2_001 + i) for i in range(60)] + [(5, 5), (3_000, 3_000)]
    edges += [(rng.randint(4_000, 4_200), rng.randint(4_000, 4_200)) for _ in range(120)]
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = sorted((top(a), top(b)))
            root[b] = a
    got = components(spark.createDataFrame(edges, "a LONG, b LONG"), Workspace(spark, "test"), "graph")
    assert {r["node"]: r["component"] for r in got.collect()} == {x: top(x) for x in root}
