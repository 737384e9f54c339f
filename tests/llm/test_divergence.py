"""Source comparison against a word by word calculation."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardseg.llm.divergence import compare_sources, shares

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_docs, top):
    counts, held = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or ""][source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        whole = sum(sources.values(), Counter())

        def share_of(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share = {s: share_of(c) for s, c in sources.items()}
        q = share_of(whole)
        for s, p in share.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), x.encode()) for x, o in share.items() if x != s]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if sources[s][t] and p[t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_word_by_word_calculation(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    want = brute_force([tuple(r) for r in docs.select("lang", "source", "text").collect()], 3, 200)
    assert sorted(tuple(r) for r in compare_sources(docs).collect()) == want and len(want) > 1000


def test_odd_rows(spark):
    rows = [
        ("en", "a", "One two, THREE three3three", 1),
        ("en", "a", "one " * 100_000 + "two", 1),
        ("en", None, "É one é É", 1),
        ("en", "", "one two", 1),
        ("en", "no words", "12 34 !", 1),
        ("en", "null text", None, 1),
        (None, "a", "rare words only", 1),
        (None, "b", "", 1),
        ("single", "a", "one one one", 1),
    ]
    docs = spark.createDataFrame(rows, "lang STRING, source STRING, text STRING, value INT")
    got = sorted(tuple(r) for r in compare_sources(docs, min_docs=2, top=3).collect())
    assert got == brute_force([r[:3] for r in rows], 2, 3)
    assert ("", "a", "pair", "b", 0, 1) in got
    assert compare_sources(docs.limit(0)).count() == 0


def test_shares_of_very_large_counts():
    total = 9 * 10**15
    counts = np.array([0, 1, 10**10, total - 1])
    assert shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
