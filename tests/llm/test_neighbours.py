"""Approximate neighbours against all inner products."""

import numpy as np
import pytest

from cardseg.llm.neighbours import embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, score STRING"


def exact(rows, queries, k=20):
    """{query: [(id, score), ...]} from every product."""
    out = {}
    for q, x in queries:
        scored = [(float((np.array(x, float) * np.array(y, float)).sum()), i) for i, y in rows if i != q]
        out[q] = [(i, s) for s, i in sorted(scored, key=lambda p: (-p[0], p[1]))[:k]]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recall_on_embeddings(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    want = exact(rows, [r for r in rows if r[0] % 20 == 0])
    got = {}
    for r in sorted(embedding_neighbours(spark, f"{data_root}/{folder}").collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    shared = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(shared) >= 0.9
    scores = {q: dict(v) for q, v in exact(rows, [r for r in rows if r[0] % 20 == 0], len(rows)).items()}
    assert all(abs(scores[q][i] - s) < 1e-12 for q, v in got.items() for i, s in v)


def test_odd_rows_and_ties(spark):
    good = [(i, [1.0, float(i % 3)]) for i in range(1, 9)] + [(20, [3.0, 4.0]), (21, [2.0**99, 2.0**99])]
    odd = [(30, None), (31, [0.0, 0.0]), (32, [None, 1.0]), (33, [float("nan"), 1.0]), (34, [float("inf"), 1.0]), (None, [1.0, 1.0]), (35, [1.0, 2.0, 3.0])]
    rows = spark.createDataFrame([(*r, "x") for r in good + good[:2] + odd], SCHEMA)
    got = nearest_neighbours(rows, rows.where("vec_id IN (1, 20, 30, 31, 35)"), k=5).collect()
    want = exact(good, [good[0], good[8]], k=5)
    for query in want:
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert [(i, s) for _, i, s in found] == want[query] and [r for r, _, _ in found] == [1, 2, 3, 4, 5]
    assert {r["query_id"] for r in got} == {1, 20}
    assert nearest_neighbours(rows.limit(0), rows).count() == 0
    assert nearest_neighbours(rows, rows.limit(0)).count() == 0
