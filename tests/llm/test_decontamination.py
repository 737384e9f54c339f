"""Benchmark passages against a plain search for every window."""

import random
import re

import pytest

from cardseg.llm import decontamination
from cardseg.llm.decontamination import benchmark_passages, mark_passages

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def searched(docs, items, window):
    """{id: (words, hit words, sorted item ids)} by comparing every position with every window."""
    windows = []
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        windows += [(words[i : i + size], item) for i in range(len(words) - size + 1) if size]
    out = {}
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for run, item in windows:
            for i in range(len(words) - len(run) + 1):
                if words[i] == run[0] and words[i : i + len(run)] == run:
                    hit.update(range(i, i + len(run)))
                    found.add(item or "")
        out[key] = (len(words), len(hit), sorted(found))
    return out


def as_dict(rows):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["found_items"]) for r in rows}


@pytest.fixture()
def random_texts():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "C", "é", "d!"]) for _ in range(n))
    return [(i, text(rng.randint(0, 60))) for i in range(60)], [(str(i), text(rng.randint(0, 9))) for i in range(12)]


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 40])
def test_random_texts_match_plain_search(spark, random_texts, bytes_per_pass, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", bytes_per_pass)
    docs, items = random_texts
    marked = mark_passages(
        spark.createDataFrame(docs, "doc_id LONG, text STRING"),
        spark.createDataFrame(items, "item_id STRING, text STRING"),
        window=5,
    )
    assert as_dict(marked.collect()) == searched(docs, items, 5)


def test_odd_rows_and_cut(spark):
    run = " ".join(f"w{i}" for i in range(13))
    docs = [
        (1, f"Before, {run.upper()}; after.", 7),
        (2, None, 7),
        (3, "", 7),
        (4, f"{run.replace('w5', 'x')} tail", 7),
        (5, "short ITEM here", None),
        (None, run, 7),
        (5, "short ITEM here", None),
        (6, "filler " * 260 + run, 7),
        (7, "filler " * 247 + run, 7),
    ]
    items = [(1, run + " w13"), (2, "short item"), (None, "w0 " + run), (4, None), (5, "!!")]
    frame = spark.createDataFrame(docs, "doc_id LONG, text STRING, n_hit LONG")
    marked = mark_passages(frame, spark.createDataFrame(items, "item_id LONG, text STRING"), cut=True)
    assert marked.columns == ["doc_id", "text", "n_words", "n_hit", "found_items", "contaminated"]
    rows = sorted(marked.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    assert [(r["doc_id"], r["n_hit"], r["found_items"], r["contaminated"]) for r in rows] == [
        (1, 13, ["", "1"], True),
        (2, 0, [], False),
        (3, 0, [], False),
        (4, 0, [], False),
        (5, 2, ["2"], True),
        (5, 2, ["2"], True),
        (6, 13, ["", "1"], False),
        (7, 13, ["", "1"], True),
        (None, 13, ["", "1"], True),
    ]
    assert rows[0]["text"] == "Before, ; after."
    assert rows[1]["text"] is None and rows[4]["text"] == " here" and rows[6]["text"].endswith("w12")


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id LONG, text STRING")
    none = spark.createDataFrame([], "item_id LONG, text STRING")
    assert [r["n_hit"] for r in mark_passages(docs, none).collect()] == [0]
    assert mark_passages(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_plain_search(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    read = lambda name, *cols: [tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").select(*cols).collect()]
    items = [(str(i), t) for i, t in read("benchmark", "item_id", "text")]
    want = searched(read("documents", "doc_id", "text"), items, 13)
    got = benchmark_passages(spark, data_dir).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for r in got} == {
        k: (n, hit, len(found), hit > 0 and 20 * hit >= n) for k, (n, hit, found) in want.items()
    }
