"""Near copies against the similarity of every two texts."""

import itertools
import random
import re

import pytest

from cardseg.llm import similarity
from cardseg.llm.near_duplicates import first_of_each_class, join_similar, near_duplicate_classes, prefix_length

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def grams(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def compared(docs, threshold=0.8):
    """{id: (class, links)} from all pairs."""
    sets = {i: grams(t) for i, t in docs}
    words = {i: tuple(WORD.findall((t or "").lower())) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    linked = {i: set() for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and both >= threshold * (len(sets[a]) + len(sets[b]) - both):
            parent[max(root(a), root(b))] = min(root(a), root(b))
            if words[a] != words[b]:
                linked[a].add(words[b]), linked[b].add(words[a])
    return {i: (root(i), len(linked[i])) for i in sets}


def made_up_docs(count=160):
    """Texts with copies, and near copies after a few changed words."""
    rng = random.Random(3)
    new = lambda: [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(30, 120))]
    bases, docs = [new() for _ in range(12)], []
    for i in range(count):
        words = list(rng.choice(bases)) if rng.random() < 0.8 else new()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i * 3, " ".join(words)))
    return docs


@pytest.mark.parametrize("block", [1024, 5])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", block)
    docs = made_up_docs()
    got = join_similar(spark.createDataFrame(docs, "doc_id LONG, text STRING")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == compared(docs)


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(60_000))
    docs = [(5, "Same words!"), (4, "same, WORDS"), (4, "same, WORDS"), (None, "same words"), (7, None), (8, ""), (9, "?!"), (10, long), (11, long + " end")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id LONG, text STRING, class_id STRING")
    got = sorted(map(tuple, join_similar(frame).collect()), key=lambda r: (r[0] is None, r))
    assert got == [(4, 4, 0, 3), (4, 4, 0, 3), (5, 4, 0, 3), (7, 7, 0, 0), (8, 8, 0, 0), (9, 9, 0, 0), (10, 10, 1, 0), (11, 10, 1, 0), (None, None, 0, 3)]
    assert join_similar(frame.limit(0)).count() == 0


def test_prefix_shortens_until_the_recall_is_met():
    assert prefix_length(0.8, 20, 6, 0.999) == 5 and prefix_length(0.8, 4, 6, 0.999) < 5


def test_documents_table(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = near_duplicate_classes(spark, sf0001).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == compared(docs)


def test_different_texts_of_one_id_all_stay(spark):
    text = lambda name, k=40: " ".join(f"{name}{i}" for i in range(k))
    rows = [(1, text("a")), (2, text("b")), (2, text("c")), (2, text("a") + " end"), (3, text("c") + " end"), (2, text("b")), (2, text("b") + " end"), (2, None)]
    got = first_of_each_class(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    kept = sorted(((r["doc_id"], (r["text"] or "").removesuffix(" end")) for r in got))
    assert kept == [(1, text("a")), (2, ""), (2, text("b")), (2, text("c"))]
