"""Phrases against a count of all runs of words, with plain dictionaries."""

import re
from collections import Counter, defaultdict

import pytest

from cardseg.llm.phrases import mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_count, top):
    runs, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                runs[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in runs.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {
            p[i:j]
            for p, longer in often.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * longer >= 80 * f[p[i:j]]
        }
        scored = []
        for p, a in often.items():
            if p not in inside:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_full_count(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    want = brute_force([(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()], 30, 2000)
    assert sorted(tuple(r) for r in mine_phrases(docs).collect()) == want and len(want) >= 50


def test_odd_rows(spark):
    long = "alpha beta gamma delta epsilon, " * 30_000
    rows = [
        ("en", "Alpha\tBETA  gamma. delta", "x"),
        ("en", long, None),
        ("en", "a b a b a b\na b\x01 c a b\x00d ÀB àb", None),
        (None, "no no no no no! no no", None),
        ("a b\nc", "blank in the name, blank in the name", None),
        ("a b", "c\nblank in the name, blank in the name", None),
        ("xx", None, None),
        ("yy", "", None),
        ("zz", " \t .,;", None),
    ] * 2
    docs = spark.createDataFrame(rows, "lang STRING, text STRING, n STRING")
    got = sorted(tuple(r) for r in mine_phrases(docs, min_count=2, top=5).collect())
    assert got == brute_force([r[:2] for r in rows], 2, 5)
    assert mine_phrases(docs.limit(0)).count() == 0
