"""Source mixing: targets against step-by-step resharing, budgets against all subsets."""

import itertools
import random

import numpy as np
import pytest

from cardseg.llm import mixing
from cardseg.llm.components import components
from cardseg.llm.mixing import fit_budget, mix_sources, mixed_sources
from cardseg.llm.workspace import Workspace


def reshared(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Targets by sharing what is left among sources below their cap, again and again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    open_ones = {s for s in sizes if sizes[s]}
    while open_ones and left > 1e-9:
        total = sum(weight[s] for s in open_ones)
        given = {s: left * weight[s] / total for s in open_ones}
        for s in list(open_ones):
            target[s] += given[s]
            if target[s] >= repeats * sizes[s]:
                target[s] = repeats * sizes[s]
                open_ones.discard(s)
        left = share * sum(sizes.values()) - sum(target.values())
    return target


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_meet_their_targets(spark, data_root, folder):
    rows = mixed_sources(spark, f"{data_root}/{folder}").collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    want = reshared(sizes)
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(map(str, rows)) == sorted(map(str, mixed_sources(spark, f"{data_root}/{folder}").collect()))


@pytest.mark.parametrize("window", [1 << 14, 3])
def test_budget_is_fitted_as_well_as_any_subset(monkeypatch, window):
    monkeypatch.setattr(mixing, "EXACT_WINDOW", window)
    rng = random.Random(2)
    for _ in range(60):
        lengths = np.array(rng.sample(range(1, 30), 4))
        counts = np.array([rng.randint(1, 3) for _ in lengths])
        budget = rng.randint(0, int((lengths * counts).sum()) + 5)
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (taken * lengths).sum() <= budget
    # From nothing taken, dynamic programming reaches the best total of all subsets.
    sums = {sum(n * l for n, l in zip(ns, lengths)) for ns in itertools.product(*[range(c + 1) for c in counts])}
    best = mixing._knapsack(lengths, counts, budget)
    assert (best * lengths).sum() == max(s for s in sums if s <= budget)


def test_odd_rows(spark):
    rows = [(1, "a b c", None), (1, "a b c", None), (None, "d\te\nf g", "s"), (2, None, "s"), (3, "", "empty"), (4, "x " * 300_000, "long")]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "doc_id LONG, text STRING, source STRING, size INT")
    got = mix_sources(frame).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 3, 3, 4, 300_000]
    assert all(0 <= r["copies"] <= 2 for r in got) and mix_sources(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (1, 0), (500, 500)], "a LONG, b LONG")
    got = {r["node"]: r["component"] for r in components(edges, Workspace(spark, "test"), "made").collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}
