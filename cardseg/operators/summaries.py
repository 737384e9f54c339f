"""Cleaning the holder extract.

The extract delivers one summary row per holder, then corrected re-sends (same
holder, later ``extract_ts``) and identical repeats. These operators pick the
current row per holder, keep the complete ones and report what was dropped.

The latest row per holder is found with one ``groupBy`` whose aggregates (``max``
and ``min`` over structs) combine map-side, so a holder delivered millions of
times is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardseg import FEATURES, KEY
from cardseg.functions.columns import any_missing, first_true_index, missing, same_values

TS = "extract_ts"

# Columns that hold money or counts and may not be negative.
NON_NEGATIVE = (
    "BALANCE",
    "PURCHASES",
    "ONEOFF_PURCHASES",
    "INSTALLMENTS_PURCHASES",
    "CASH_ADVANCE",
    "CREDIT_LIMIT",
    "PAYMENTS",
    "MINIMUM_PAYMENTS",
    "CASH_ADVANCE_TRX",
    "PURCHASES_TRX",
)

# Columns that are shares and must lie in 0..1.
SHARES = (
    "BALANCE_FREQUENCY",
    "PURCHASES_FREQUENCY",
    "ONEOFF_PURCHASES_FREQUENCY",
    "PURCHASES_INSTALLMENTS_FREQUENCY",
    "CASH_ADVANCE_FREQUENCY",
    "PRC_FULL_PAYMENT",
)


def latest_per_key(df: DataFrame, key: str | Sequence[str], ts: str) -> DataFrame:
    """Per key: the row count, the greatest row at the latest ``ts`` and whether it is unique.

    Returns the key columns, ``rows``, ``row`` (a struct of the other columns, in
    input order, of one row at the latest ``ts``) and ``unique`` (no other
    distinct row shares that ``ts``). Identical repeats never make a row
    ambiguous.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != ts]
    hi = F.max(F.struct(F.col(ts).alias("_ts"), *[F.col(c) for c in others]))
    lo = F.min(F.struct((-F.unix_micros(F.col(ts))).alias("_ts"), *[F.col(c) for c in others]))
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), hi.alias("_hi"), lo.alias("_lo"))
    row = F.struct(*[(F.col("_hi._ts") if c == ts else F.col(f"_hi.{c}")).alias(c) for c in df.columns if c not in keys])
    return grouped.select(
        *keys,
        "rows",
        row.alias("row"),
        same_values(F.col("_hi"), F.col("_lo"), others).alias("unique"),
    )


def expand_latest(latest: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Current rows (unambiguous latest deliveries) from ``latest_per_key`` output, in input column order."""
    unique = latest.where(F.col("unique"))
    return unique.select(*[F.col(c) if c in keys else F.col(f"row.{c}").alias(c) for c in columns])


def current_summaries(raw: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """One row per holder: its latest delivered row.

    Identical repeats count once; a holder whose latest ``ts`` carries two or more
    distinct rows is left out, since no delivery says which is right. All input
    columns are returned unchanged.
    """
    return expand_latest(latest_per_key(raw, key, ts), raw.columns, [key])


def is_complete(features: Sequence[str] = FEATURES) -> F.Column:
    return ~any_missing(features)


def complete_rows(current: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Current rows with no null or NaN feature, all columns kept."""
    return current.where(is_complete(features))


def drop_incomplete(current: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES) -> DataFrame:
    """The complete holders: key and features of rows without a null or NaN feature.

    Infinite values are kept, as they are not missing.
    """
    return complete_rows(current, features).select(key, *features)


def row_counts(raw: DataFrame, key: str = KEY, ts: str = TS, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows before and after each cleaning step, in one pass over the extract.

    total counts every delivered row, holders the distinct keys, current the
    holders with an unambiguous latest row and complete those whose latest row
    has every feature.
    """
    return counts_from_latest(latest_per_key(raw, key, ts), features)


def counts_from_latest(latest: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """total, holders, current, complete and dropped from ``latest_per_key`` output."""
    complete = F.col("unique") & ~any_missing([f"row.{f}" for f in features])
    return latest.agg(
        F.sum("rows").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("holders"),
        F.count_if(F.col("unique")).alias("current"),
        F.count_if(complete).alias("complete"),
    ).select(
        F.coalesce("total", F.lit(0).cast("bigint")).alias("total"),
        "holders",
        "current",
        "complete",
        (F.col("current") - F.col("complete")).alias("dropped"),
    )


def preview(complete: DataFrame, n: int = 3, key: str = KEY) -> DataFrame:
    """The ``n`` holders with the smallest key, in binary string order, ranked 1..n.

    A distributed top-n: each task keeps its own n smallest keys before the
    final merge, so the window below only ever sees n rows.
    """
    first = complete.orderBy(F.col(key)).limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(F.col(key))).cast("int"))
    return ranked.select("rank", *complete.columns)


def feature_null_profile(current: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: rows, nulls, NaNs and rows where it is the only missing feature."""
    gaps = sum((missing(f).cast("int") for f in features), F.lit(0))
    flagged = current.select(*features, gaps.alias("_gaps"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(features):
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"n{i}"),
            F.count_if(F.isnan(F.col(f))).alias(f"a{i}"),
            F.count_if(missing(f) & (F.col("_gaps") == 1)).alias(f"o{i}"),
        ]
    totals = flagged.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"a{i}").alias("nans"),
                F.col(f"o{i}").alias("only_gap"),
            )
            for i, f in enumerate(features)
        ]
    )
    return totals.select("rows", F.inline(entries)).select("position", "feature", "rows", "nulls", "nans", "only_gap")


def duplicate_summary_report(raw: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Holders delivered more than once: deliveries, distinct rows, first and last delivery.

    ``conflict`` marks holders whose deliveries differ, as opposed to harmless
    identical repeats. Both aggregation levels combine map-side.
    """
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    return per_key.where(F.col("deliveries") > 1).select(
        key, "deliveries", "distinct_rows", "first_ts", "last_ts", (F.col("distinct_rows") > 1).alias("conflict")
    )


VALIDATION_REASONS = ("blank_id", "missing_value", "negative_amount", "bad_share")


def summary_checks(raw: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES) -> DataFrame:
    """Every delivered row with ``reason`` (first failing check, or null) and ``accepted``."""
    checks = [
        F.trim(F.col(key)) == "",
        any_missing(features),
        _any([F.col(c) < 0 for c in NON_NEGATIVE]),
        _any([(F.col(c) < 0) | (F.col(c) > 1) for c in SHARES]),
    ]
    idx = first_true_index([F.coalesce(c, F.lit(False)) for c in checks])
    reasons = F.array(*[F.lit(r) for r in VALIDATION_REASONS])
    reason = F.when(idx.isNotNull(), F.element_at(reasons, idx + 1))
    return raw.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def summary_validation(raw: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Per delivered row: holder, delivery time, whether it is accepted and why not."""
    return summary_checks(raw, key).select(key, ts, "accepted", "reason")


def _any(conds: Sequence[F.Column]) -> F.Column:
    expr = F.lit(False)
    for c in conds:
        expr = expr | c
    return expr
