"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Six-month card window, [start, end), in UTC.
WINDOW_START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
WINDOW_END = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

# Transaction kinds the feed may carry, after trimming and lower-casing.
VALID_KINDS = ("purchase", "installment_purchase", "cash_advance", "payment", "refund")
SPEND_KINDS = ("purchase", "installment_purchase")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def in_window(ts: str | Column, start: dt.datetime = WINDOW_START, end: dt.datetime = WINDOW_END) -> Column:
    """start <= ts < end. Compared as instants on the column itself, so Parquet scans push it down."""
    return (col(ts) >= F.lit(start)) & (col(ts) < F.lit(end))


def before(ts: str | Column, cutoff: dt.datetime) -> Column:
    return col(ts) < F.lit(cutoff)


def normalised_kind(kind: str | Column = "kind") -> Column:
    """Kind with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(col(kind)))


def seeded_digest(seed: int, key: str | Column) -> Column:
    """Hex md5 of '<seed>:<key>', a stable per-row pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))


def seeded_unit32(seed: int, key: str | Column) -> Column:
    """First 8 hex digits of the seeded digest as an unsigned 32-bit integer."""
    return F.conv(F.substring(seeded_digest(seed, key), 1, 8), 16, 10).cast("bigint")


def missing(c: str | Column) -> Column:
    """True when a value is null or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def any_missing(cols: Sequence[str]) -> Column:
    expr = F.lit(False)
    for name in cols:
        expr = expr | missing(name)
    return expr


def same_values(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Field-by-field null-safe equality of two structs with the given fields."""
    expr = F.lit(True)
    for name in fields:
        expr = expr & left[name].eqNullSafe(right[name])
    return expr


def first_true_index(conditions: Sequence[Column]) -> Column:
    """Index of the first condition that holds, or null."""
    return F.coalesce(*[F.when(c, F.lit(i)) for i, c in enumerate(conditions)], F.lit(None).cast("int"))
