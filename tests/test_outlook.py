"""Predictions, scores and periods, checked against plain calculations and the laws they keep. Small rows are made up."""

import datetime as dt
import math
from itertools import groupby

import pandas as pd
import pytest

from cardseg.operators import drift, habits, prediction
from cardseg.operators.statements import current_statements
from cardseg.plans import jobs, monitoring
from cardseg.sources import tables
from cardseg.sources.schemas import CARD_TXNS
from test_holder_habits import missed_by_hand


def ranked_right(rows):
    """Share of pairs of a missed and a paid row in which the missed one has the higher risk."""
    frame = pd.DataFrame([(r["risk"], r["missed"]) for r in rows], columns=["risk", "missed"])
    ranks, n = frame.risk.rank(), frame.missed.sum()
    return (ranks[frame.missed].sum() - n * (n + 1) / 2) / (n * (len(frame) - n))


def test_payment_risk(spark, sf001):
    current = current_statements(tables.statements(spark, sf001))
    rows = prediction.missed_payment_risk(current).collect()
    latest = max(r["cycle_end"] for r in current.select("cycle_end").distinct().collect())
    by_hand = missed_by_hand(tables.statements(spark, sf001).collect())
    assert {r["cust_id"] for r in rows if r["missed"]} == {c for c, held in by_hand.items() if held[3]} & {r["cust_id"] for r in rows}
    assert len(rows) > 1000 and ranked_right(rows) > 0.6
    assert abs(sum(r["risk"] for r in rows) / len(rows) - sum(r["missed"] for r in rows) / len(rows)) < 0.03
    # What happens at the latest date does not show in the risk.
    amounts = ("amount_paid", "closing_balance", "credit_limit", "minimum_due")
    cols = [f"IF(cycle_end = DATE '{latest}', 0.0D, {c}) AS {c}" if c in amounts else c for c in current.columns]
    other = prediction.missed_payment_risk(current.selectExpr(*cols)).collect()
    assert {r["cust_id"]: r["risk"] for r in other} == {r["cust_id"]: r["risk"] for r in rows}


def test_payment_risk_of_few_statements(spark):
    def statement(i, cust, end, paid):
        return (i, cust, end, 100.0, 50.0, 10.0, paid, dt.datetime(2027, 1, 1))

    july, august, september = dt.date(2026, 7, 31), dt.date(2026, 8, 31), dt.date(2026, 9, 30)
    held = lambda rows: spark.createDataFrame(rows, "statement_id LONG, cust_id STRING, cycle_end DATE, credit_limit DOUBLE, "
                                              "closing_balance DOUBLE, minimum_due DOUBLE, amount_paid DOUBLE, loaded_ts TIMESTAMP")
    first = [statement(1, "a", july, 0.0), statement(2, "a", august, 0.0)]
    assert prediction.missed_payment_risk(held([])).count() == 0
    assert prediction.missed_payment_risk(held(first[:1])).count() == 0
    assert [tuple(r) for r in prediction.missed_payment_risk(held(first)).collect()] == [("a", None, True)]
    always = prediction.missed_payment_risk(held(first + [statement(3, "a", september, 10.0)])).collect()
    assert [tuple(r) for r in always] == [("a", 1.0, False)]


def test_spend_groups(spark, sf001):
    rows = monitoring.predict_spend_groups(spark, sf001).collect()
    tested = [r for r in rows if r["split"] == "test" and r["known_group"]]
    assert len(tested) > 100 and sum(r["known_group"] == r["predicted_group"] for r in tested) / len(tested) > 0.65
    assert {r["predicted_group"] for r in rows} == {"low", "medium", "high"}


def test_spend_groups_learn_from_train_holders_only(spark):
    def predicted(test_group, known=True):
        rows = [(str(i), "train" if i % 3 else "test", ["low", "medium", "high"][i % 6 // 2], *[10.0 ** (i % 6 // 2)] * 2) for i in range(60)]
        rows = [(c, s, (g if s == "train" else test_group) if known else None, *x) for c, s, g, *x in rows]
        rows += [("odd", "test", None, math.inf, -math.inf)]
        frame = spark.createDataFrame(rows, "CUST_ID STRING, split STRING, known_group STRING, a DOUBLE, b DOUBLE")
        return {r["CUST_ID"]: r["predicted_group"] for r in prediction.predict_spend_groups(frame, ["a", "b"]).collect()}

    first = predicted("low")
    assert first == predicted(None) and first["2"] == first["8"] == "medium" and first["odd"] is not None
    assert set(predicted(None, known=False).values()) == {None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_history(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    complete = drift.complete_snapshots(tables.read_table(spark, data_dir, "summary_snapshots"))
    scored = jobs.saved_model(spark, data_dir).score(complete, keep=("snapshot_date",)).collect()
    calendar = sorted({r["snapshot_date"] for r in scored})
    want = set()
    for cust, held in groupby(sorted(scored, key=lambda r: (r["CUST_ID"], r["snapshot_date"])), key=lambda r: r["CUST_ID"]):
        at = {calendar.index(r["snapshot_date"]): r["segment"] for r in held}
        for start in (i for i in at if at.get(i - 1) != at[i]):
            end = start
            while at.get(end + 1) == at[start]:
                end += 1
            want.add((cust, at[start], calendar[start], calendar[end], end - start + 1, end == len(calendar) - 1))
    got = [tuple(r) for r in monitoring.segment_history(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want
    assert drift.segment_periods(spark.createDataFrame([], "CUST_ID STRING, snapshot_date DATE, segment INT")).count() == 0


def purchase(i, cust, day, amount, second=0):
    at = dt.datetime(2026, 8, day, 12, 0, second)
    return (i, cust, at, at, " Purchase", amount, None, None, None)


def test_unusual_purchases_count_only_earlier_ones(spark):
    rows = [purchase(i, "a", 1 + i // 2, 10.0, i) for i in range(5)]
    rows += [purchase(10, "a", 3, 100.0, 4), purchase(11, "a", 3, 100.0, 5), purchase(12, "a", 3, 99.0, 5)]
    rows += [purchase(20 + i, "b", 1, 1.0, i) for i in range(4)] + [purchase(30, "b", 2, 1e9)]
    rows += [purchase(40 + i, "a", 1, odd) for i, odd in enumerate((0.0, -5.0, math.nan, math.inf, None))]
    found = lambda scale: {
        (r["txn_id"], r["earlier"], r["ratio"])
        for r in habits.unusual_purchases(
            spark.createDataFrame([(*r[:5], r[5] and r[5] * scale, *r[6:]) for r in rows + rows[:7]], CARD_TXNS)
        ).collect()
    }
    # The one at the instant of the fifth purchase has four before it; those a second later have six.
    assert found(1.0) == found(0.37) == set()
    rows[5] = purchase(10, "a", 3, 10.0, 4)
    assert found(1.0) == found(0.37) == {(11, 6, 10.0)}


def test_scores_of_few_and_equal_holders(spark):
    rows = [purchase(i, f"c{i}", 1 + i % 2, 5.0) for i in range(4)] + [purchase(9, "c0", 1, math.nan)]
    scores = habits.rfm_scores(spark.createDataFrame(rows + rows, CARD_TXNS)).collect()
    assert {r["cust_id"]: tuple(r)[2:] for r in scores} == {
        f"c{i}": (1, 5.0, 3 if i % 2 else 1, 1, 1) for i in range(4)
    }
    assert habits.rfm_scores(spark.createDataFrame([], CARD_TXNS)).count() == 0
