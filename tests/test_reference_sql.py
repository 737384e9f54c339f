"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt

import pytest

from cardseg.plans import feeds, segments, streams
from helpers import close, duck

PAIRS = {
    "current_summaries": (segments.current_summaries_table, segments.CURRENT_SUMMARIES_SQL),
    "drop_incomplete": (segments.complete_holders, segments.COMPLETE_HOLDERS_SQL),
    "row_counts": (segments.row_counts, segments.ROW_COUNTS_SQL),
    "preview": (segments.preview, segments.PREVIEW_SQL),
    "feature_null_profile": (segments.feature_null_profile, segments.FEATURE_NULL_PROFILE_SQL),
    "duplicate_summary_report": (segments.duplicate_summary_report, segments.DUPLICATE_SUMMARY_REPORT_SQL),
    "assemble_features": (segments.assemble, segments.ASSEMBLE_FEATURES_SQL),
    "scaler_fit": (segments.scaler_fit, segments.SCALER_FIT_SQL),
    "train_test_split": (segments.train_test_split, segments.TRAIN_TEST_SPLIT_SQL),
    "summary_validation": (feeds.summary_validation, segments.SUMMARY_VALIDATION_SQL),
    "dedupe_card_txns": (feeds.dedupe_card_txns, feeds.DEDUPE_CARD_TXNS_SQL),
    "holder_txn_rollup": (feeds.holder_txn_rollup, feeds.HOLDER_TXN_ROLLUP_SQL),
    "late_txn_report": (feeds.late_txn_report, feeds.LATE_TXN_REPORT_SQL),
    "approx_distinct_active_holders": (feeds.approx_distinct_active_holders, feeds.APPROX_DISTINCT_ACTIVE_HOLDERS_SQL),
    "txn_validation": (feeds.txn_validation, feeds.TXN_VALIDATION_SQL),
    "current_statements": (feeds.current_statements, feeds.CURRENT_STATEMENTS_SQL),
    "holder_statement_rollup": (feeds.holder_statement_rollup, feeds.HOLDER_STATEMENT_ROLLUP_SQL),
    "summary_txn_reconciliation": (feeds.summary_txn_reconciliation, feeds.SUMMARY_TXN_RECONCILIATION_SQL),
    "card_accounts_fixture": (feeds.card_accounts_fixture, feeds.CARD_ACCOUNTS_FIXTURE_SQL),
    "rfm_scores": (feeds.rfm_scores, feeds.RFM_SCORES_SQL),
    "unusual_purchases": (feeds.unusual_purchases, feeds.UNUSUAL_PURCHASES_SQL),
    "limit_raise_effect": (feeds.limit_raise_effect, feeds.LIMIT_RAISE_EFFECT_SQL),
    "stream_daily_spend": (streams.stream_daily_spend, streams.STREAM_DAILY_SPEND_SQL),
}

APPROXIMATE = {"approx_distinct_active_holders": 0.02}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    query, sql = PAIRS[name]
    data_dir = f"{data_root}/{folder}"
    got_df = query(spark, data_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck(data_dir).execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    rel = APPROXIMATE.get(name, 1e-9)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if name in APPROXIMATE and isinstance(a, int) and isinstance(b, int):
                assert abs(a - b) <= rel * b, (name, g, w)
            elif isinstance(a, float) or isinstance(b, float):
                assert close(float(a) if a is not None else None, float(b) if b is not None else None, rel), (name, g, w)
            else:
                assert a == b, (name, g, w)
