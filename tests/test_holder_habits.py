"""Missed payments, category pairs, reconciliation and merchant ranks, against plain calculations."""

import calendar
import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from cardseg.operators.statements import current_statements, missed_minimum_payments
from cardseg.operators.txns import category_affinity, top_merchants_per_segment
from cardseg.plans import feeds, jobs
from cardseg.sources import tables
from cardseg.sources.schemas import CARD_SUMMARIES, CARD_TXNS, MERCHANTS


def missed_by_hand(rows):
    """cust_id -> (checked, missed, longest_run, missed_latest), month by month."""
    by_holder = defaultdict(dict)
    for r in rows:
        held = by_holder[r["cust_id"]].get(r["cycle_end"])
        if held is None or (r["loaded_ts"], r["statement_id"]) > (held["loaded_ts"], held["statement_id"]):
            by_holder[r["cust_id"]][r["cycle_end"]] = r
    out = {}
    for cust, cycles in by_holder.items():
        checked = missed = longest = 0
        runs = {}
        for day in sorted(cycles):
            before = day.replace(day=1) - dt.timedelta(1)
            due = cycles[before]["minimum_due"] if before in cycles else None
            is_checked = due is not None and due > 0
            is_missed = is_checked and cycles[day]["amount_paid"] < due
            runs[day] = runs.get(before, 0) + 1 if is_missed else 0
            checked, missed, longest = checked + is_checked, missed + is_missed, max(longest, runs[day])
        if missed:
            out[cust] = (checked, missed, longest, runs[max(cycles)] > 0)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_minimum_payments(spark, data_root, folder):
    rows = tables.statements(spark, f"{data_root}/{folder}").collect()
    segment = {r["CUST_ID"]: r["segment"] for r in jobs.segment_holders_kmeans(spark, f"{data_root}/{folder}").collect()}
    got = {r["cust_id"]: r for r in feeds.missed_minimum_payments(spark, f"{data_root}/{folder}").collect()}
    want = missed_by_hand(rows)
    assert {c: tuple(r)[1:5] for c, r in got.items()} == want and len(want) > 5
    assert {c: r["segment"] for c, r in got.items()} == {c: segment.get(c) for c in want}


def test_runs_break_at_gaps_and_reissues_count_once(spark):
    def statement(i, cust, month, due, paid, loaded=1):
        end = dt.date(2026, month, calendar.monthrange(2026, month)[1])
        return (i, cust, end, 1.0, 1.0, due, paid, dt.datetime(2027, 1, loaded))

    rows = [
        *[statement(i, "gap", m, 10.0, 1.0) for i, m in enumerate((7, 8, 9, 11, 12))],
        *[statement(10 + i, "paid between", m, 10.0, 10.0 if m == 9 else 0.0) for i, m in enumerate((7, 8, 9, 10, 11))],
        statement(20, "reissued", 7, 10.0, 0.0),
        statement(21, "reissued", 8, 10.0, 0.0),
        statement(22, "reissued", 8, 10.0, 10.0, loaded=2),
        statement(30, "nothing due", 7, 0.0, 0.0),
        statement(31, "nothing due", 8, float("nan"), -1.0),
        statement(32, "nothing due", 9, None, 0.0),
        statement(33, "nothing due", 10, 5.0, 0.0),
    ]
    schema = "statement_id LONG, cust_id STRING, cycle_end DATE, credit_limit DOUBLE, closing_balance DOUBLE, "
    schema += "minimum_due DOUBLE, amount_paid DOUBLE, loaded_ts TIMESTAMP"
    out = missed_minimum_payments(current_statements(spark.createDataFrame(rows, schema)))
    assert {tuple(r) for r in out.collect()} == {("gap", 3, 3, 2, True), ("paid between", 4, 3, 2, True)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_affinity(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    segment = {r["CUST_ID"]: r["segment"] for r in jobs.segment_holders_kmeans(spark, data_dir).collect()}
    con = duckdb.connect()
    for t in ("card_txns", "merchants"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    used = con.execute(
        f"SELECT DISTINCT cust_id, category FROM ({feeds.DEDUPE_CARD_TXNS_SQL}) t JOIN merchants USING (merchant_id) "
        "WHERE kind IN ('purchase', 'installment_purchase') AND category IS NOT NULL "
        "AND txn_ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND txn_ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'"
    ).fetchall()
    by_holder = defaultdict(set)
    for cust, category in used:
        if cust in segment:
            by_holder[cust].add(category)
    n, users, both = Counter(), Counter(), Counter()
    for cust, categories in by_holder.items():
        s = segment[cust]
        n[s] += 1
        users.update((s, c) for c in categories)
        both.update((s, *pair) for pair in combinations(sorted(categories), 2))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in feeds.category_affinity_by_segment(spark, data_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(both) and len(both) > 10
    for (s, a, b), (count, support, lift) in got.items():
        assert support == pytest.approx(count / n[s]) and lift == pytest.approx(count * n[s] / (users[s, a] * users[s, b]))


def _purchase(i, cust, amount, merchant):
    day = dt.datetime(2026, 8, 1)
    return (i, cust, day, day, "purchase", amount, merchant, None, None)


def test_rows_without_a_merchant_take_no_rank(spark):
    feed = spark.createDataFrame(
        [_purchase(1, "a", 1e9, None), _purchase(2, "a", 5.0, 7), _purchase(3, "a", 5.0, 3), _purchase(4, "b", 1.0, 99)], CARD_TXNS
    )
    merchants = spark.createDataFrame([(i, f" shop {i} ", c, 1, "NL", None) for i, c in ((3, "food"), (7, None))], MERCHANTS)
    segments = spark.createDataFrame([("a", 0), ("b", 1)], "CUST_ID STRING, segment INT")
    got = sorted(tuple(r) for r in top_merchants_per_segment(feed, merchants, segments).collect())
    assert got == [(0, 1, 3, "shop 3", 5.0, 1), (0, 2, 7, "shop 7", 5.0, 1), (1, 1, 99, None, 1.0, 1)]
    assert category_affinity(feed, merchants, segments).count() == 0


def test_one_cent_is_a_match_at_any_size(spark, tmp_path):
    totals = [0.1, 0.7, 19.99, 123_456.78, 87_654_321.09, 999_999_999.99]
    day = dt.datetime(2027, 1, 2)
    extract, feed = [], []
    for i, total in enumerate(totals):
        for j, cents in enumerate((-2, -1, 0, 1, 2)):
            cust = f"{i}:{cents}"
            delivered = (round(total * 100) + cents) / 100
            extract.append((cust, 1.0, 1.0, delivered, *[1.0] * 7, 1, 1, *[1.0] * 4, 6, day))
            feed.append(_purchase(10 * i + j, cust, total, 1))
    spark.createDataFrame(extract, CARD_SUMMARIES).write.parquet(f"{tmp_path}/card_summaries.parquet")
    spark.createDataFrame(feed, CARD_TXNS).write.parquet(f"{tmp_path}/card_txns.parquet")
    for r in feeds.summary_txn_reconciliation(spark, str(tmp_path)).collect():
        cents = int(r["CUST_ID"].split(":")[1])
        assert r["status"] == ("match" if abs(cents) <= 1 else "mismatch") and r["diff"] == -cents / 100
