"""Repeated lines against reference SQL, and on odd rows."""

import duckdb
import pytest

from cardseg.llm.line_dedup import REPEATED_LINES_DROPPED_SQL, drop_repeated_lines, repeated_lines_dropped


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{folder}/documents.parquet'")
    want = con.execute(REPEATED_LINES_DROPPED_SQL).fetchall()
    got = [tuple(r) for r in repeated_lines_dropped(spark, f"{data_root}/{folder}").collect()]
    assert sorted(got) == sorted(want) and any(r[2] for r in got)


def test_odd_rows(spark):
    long = "\n".join(f"line number {i}" for i in range(50_000))
    rows = [
        (2, "  A Shared line\t\nown words here\nshort", "x"),
        (1, "a shared LINE\nA SHARED LINE\nshort", "x"),
        (3, "É shared line\na shared line\r", None),
        (4, "é shared line", None),
        (None, "a shared line", None),
        (5, None, None),
        (6, "", None),
        (7, long, None),
        (7, "line number 5\nanother text of it", None),
    ]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id LONG, text STRING, n_lines STRING"))
    assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    got = {(r["doc_id"], r["n_lines"]): (r["text"], r["n_dropped"]) for r in out.collect()}
    assert got == {
        (2, 3): ("own words here\nshort", 1),
        (1, 3): (rows[1][1], 0),
        (3, 2): ("É shared line", 1),
        (4, 1): ("é shared line", 0),
        (None, 1): ("a shared line", 0),
        (5, 1): ("", 0),
        (6, 1): ("", 0),
        (7, 50_000): (long, 0),
        (7, 2): (rows[8][1], 0),
    }
    assert drop_repeated_lines(out.select("doc_id", "text").limit(0)).count() == 0
