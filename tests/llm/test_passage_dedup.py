"""Repeated passages against a comparison of every two paragraphs."""

import itertools
import random
import re

from cardseg.llm.passage_dedup import drop_repeated_passages, repeated_passages_dropped, tuned_bands


def grams(line):
    words = line.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def cleaned(docs, min_words=20):
    """{id: text} after comparing all paragraphs with each other."""
    places = [(i, p, line) for i, t in docs for p, line in enumerate((t or "").split("\n")) if len(line.split()) >= min_words]
    cluster = list(range(len(places)))

    def root(i):
        while cluster[i] != i:
            i = cluster[i]
        return i

    sets = [grams(line) for _, _, line in places]
    for a, b in itertools.combinations(range(len(places)), 2):
        both = len(sets[a] & sets[b])
        if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
            cluster[root(b)] = root(a)
    first = {}
    for i, (doc, _, _) in enumerate(places):
        first[root(i)] = min(doc, first.get(root(i), doc))
    gone = {(doc, p) for i, (doc, p, _) in enumerate(places) if first[root(i)] != doc}
    return {i: None if t is None else "\n".join(x for p, x in enumerate(t.split("\n")) if (i, p) not in gone) for i, t in docs}


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    line = lambda k: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(k))
    shared = [line(rng.randint(20, 70)) for _ in range(8)]
    docs = []
    for i in range(60):
        lines = [line(rng.randint(1, 50)) for _ in range(rng.randint(0, 4))]
        for passage in rng.sample(shared, 2):
            words = passage.split()
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "other"
            lines.insert(rng.randint(0, len(lines)), " ".join(words))
        docs.append((i, "\n".join(lines)))
    got = drop_repeated_passages(spark.createDataFrame(docs, "doc_id LONG, text STRING")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == cleaned(docs)


def test_odd_rows(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    long = "\n".join(" ".join(f"v{i}x{j}" for j in range(25)) for i in range(3000))
    rows = [(2, f"a\n{passage}\nb"), (1, passage.upper()), (2, f"c\n{passage}"), (None, passage), (3, None), (4, ""), (5, long), (1, passage.upper())]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, kept_in STRING")
    got = sorted(map(tuple, drop_repeated_passages(frame).collect()), key=str)
    want = [(2, "a\nb", 1, [1]), (1, passage.upper(), 0, []), (2, "c", 1, [1]), (None, passage, 0, []), (3, None, 0, []), (4, "", 0, []), (5, long, 0, []), (1, passage.upper(), 0, [])]
    assert got == sorted(want, key=str)
    assert drop_repeated_passages(frame.limit(0)).count() == 0


def test_runs_inside_lines_and_over_line_breaks(spark):
    rng = random.Random(3)
    words = lambda k: [f"w{rng.randint(0, 10**9)}" for _ in range(k)]
    join = " ".join
    notice, spread, short, a, b, c = words(60), words(55), words(49), words(70), words(90), words(100)
    in_short_lines = "\n".join(join(spread[i : i + 5]) for i in range(0, 55, 5))
    docs = [
        (1, f"{join(a)} {join(notice)}, {join(b)}\n{join(spread)} {join(short)} {join(c)}"),
        (2, f"{join(b[::-1])} {join(notice).upper()}. {join(a[::-1])}"),
        (3, f"start\n{in_short_lines}\nend"),
        (4, f"{join(c[::-1])} {join(short)} {join(a[::2])}"),
        (5, f"{join(c[::3])}\nhead {join(notice[:30])}\n\n{join(notice[30:])} tail"),
    ]
    got = drop_repeated_passages(spark.createDataFrame(docs, "doc_id LONG, text STRING")).collect()
    assert sorted(map(tuple, got)) == [
        (*docs[0], 0, []),
        (2, f"{join(b[::-1])} {join(a[::-1])}", 1, [1]),
        (3, "start\nend", 1, [1]),
        (*docs[3], 0, []),
        (5, f"{join(c[::3])}\nhead\ntail", 1, [1]),
    ]


def test_bands_are_tuned_for_recall():
    bands, rows = tuned_bands(0.8, 0.999)
    assert bands * rows <= 64 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_documents_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = repeated_passages_dropped(spark, sf0001).collect()
    assert len(got) == docs.count() and 0 < sum(r["n_dropped"] for r in got)


def test_no_long_run_is_left_twice(spark, sf001):
    first = {}
    for row in sorted(repeated_passages_dropped(spark, sf001).collect()):
        words = re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        for i in range(len(words) - 49):
            assert first.setdefault(hash(tuple(words[i : i + 50])), row["doc_id"]) == row["doc_id"]
