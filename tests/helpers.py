"""Small helpers shared by the tests."""

import math

import duckdb


def duck(data_dir: str, tables=("card_summaries", "card_txns", "statements", "merchants", "customer", "orders")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def rows_close(left, right, rel=1e-9):
    assert len(left) == len(right), (len(left), len(right))
    for x, y in zip(left, right):
        assert len(x) == len(y)
        for a, b in zip(x, y):
            if isinstance(a, float) or isinstance(b, float):
                assert close(a, b, rel), (x, y)
            else:
                assert a == b, (x, y)
