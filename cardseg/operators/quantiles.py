"""Exact and approximate quantiles that scale with the table.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not survive a billion-row extract. ``exact_quantiles``
gets the same answer (linear interpolation at position p*(n-1)) by counting. Each round
takes two passes for all quantiles together:

1. a mergeable sketch of fixed size proposes values close to the wanted ranks;
2. the rows below and at each proposed value are counted, which shows whether it has a
   wanted rank, and if not, between which two values the rank lies.

The next round looks only there. Up to about 50,000 rows the sketch hits every rank, so one
round is enough; each further round takes 10,000 times as many. Values never leave their
tasks, and a proposal that is off costs a round, not the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardseg.operators import fitting

ACCURACY = 100_000
MARGIN = 3.0 / ACCURACY


@dataclass
class _Gap:
    """An open range of a column's values that holds wanted ranks, and how many rows lie before and in it."""

    column: str
    low: float | None
    high: float | None
    before: int
    rows: int
    ranks: set[int] = field(default_factory=set)

    def proposals(self):
        """Quantiles of the range that should have the wanted ranks or enclose them."""
        x = F.col(self.column).cast("double")
        inside = F.lit(True)
        if self.low is not None:
            inside = inside & (x > self.low)
        if self.high is not None:
            inside = inside & (x < self.high)
        wanted = [(rank - self.before + 0.5) / self.rows for rank in sorted(self.ranks)]
        around = [max(0.0, wanted[0] - MARGIN), *wanted, min(1.0, wanted[-1] + MARGIN)]
        return F.percentile_approx(F.when(inside, x), around, ACCURACY)


class _Counts:
    """Rows below and at each of the given values of each column, for ``fitting.run``."""

    where = None

    def __init__(self, values: list[tuple[int, float]]):
        self.values = values
        self.result = None

    def params(self):
        return None if self.result is not None else self.values

    @staticmethod
    def kernel(values: list[tuple[int, float]], rows: np.ndarray) -> np.ndarray:
        return np.array([[np.count_nonzero(rows[:, c] < v), np.count_nonzero(rows[:, c] == v)] for c, v in values]).ravel()

    def update(self, sums) -> None:
        self.result = np.asarray(sums).reshape(-1, 2).astype(np.int64)


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], counts: dict[str, int] | None = None
) -> dict[tuple[str, float], float | None]:
    """Exact quantile of each column at each probability, ignoring nulls; null for a column without values.

    ``counts`` (non-null values per column) saves a pass when the caller knows them.
    """
    if counts is None:
        counts = fitting.one_pass(df, [F.count(F.col(c)).alias(c) for c in cols]).asDict()
    position = {(c, p): p * (counts[c] - 1) for c in cols for p in probs if counts[c]}
    gaps = []
    for (c, p), at in position.items():
        ranks = {math.floor(at), min(math.floor(at) + 1, counts[c] - 1)}
        gaps.append(_Gap(c, None, None, 0, counts[c], ranks))
    values: dict[tuple[str, int], float] = {}
    while gaps:
        gaps = _narrowed(df, gaps, values)

    def interpolated(c: str, p: float) -> float | None:
        if (c, p) not in position:
            return None
        at = position[(c, p)]
        low, high = (values[(c, min(math.floor(at) + i, counts[c] - 1))] for i in (0, 1))
        return low if low == high or at == math.floor(at) else low + (at - math.floor(at)) * (high - low)

    return {(c, p): interpolated(c, p) for c in cols for p in probs}


def values_at_ranks(df: DataFrame, ranks: dict[str, Sequence[int]], rows: int) -> dict[tuple[str, int], float]:
    """The value at each rank (from 0) of each column of ``df``, which has ``rows`` rows and no nulls."""
    gaps = [_Gap(c, None, None, 0, rows, {rank}) for c, wanted in ranks.items() for rank in sorted(set(wanted))]
    values: dict[tuple[str, int], float] = {}
    while gaps:
        gaps = _narrowed(df, gaps, values)
    return values


def _narrowed(df: DataFrame, gaps: list[_Gap], values: dict[tuple[str, int], float]) -> list[_Gap]:
    """One round: add the ranks that were hit to ``values``, and return the smaller gaps of the others."""
    proposed = fitting.one_pass(df, [gap.proposals().alias(f"p{i}") for i, gap in enumerate(gaps)])
    columns = sorted({gap.column for gap in gaps})
    by_column = {c: sorted({v for i, gap in enumerate(gaps) if gap.column == c for v in proposed[i]}) for c in columns}
    counted = _Counts([(j, v) for j, c in enumerate(columns) for v in by_column[c]])
    fitting.run(df, [counted], columns)
    held = iter(counted.result.tolist())
    known = {c: [(v, *next(held)) for v in by_column[c]] for c in columns}
    left: dict[tuple, _Gap] = {}
    for gap in gaps:
        for rank in gap.ranks:
            low, high, before, after = gap.low, gap.high, gap.before, gap.before + gap.rows
            for value, below, equal in known[gap.column]:
                if below <= rank < below + equal:
                    values[(gap.column, rank)] = value
                    break
                if below + equal <= rank and below + equal >= before:
                    low, before = value, below + equal
                elif below > rank and below <= after:
                    high, after = value, below
            else:
                smaller = _Gap(gap.column, low, high, before, after - before)
                left.setdefault((gap.column, before), smaller).ranks.add(rank)
    return list(left.values())


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per column and probability with a value whose rank is within n/accuracy of p*n."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.lit(float(p)).alias("p"), F.col(f"q{i}")[j].alias("value"))
            for i, c in enumerate(cols)
            for j, p in enumerate(probs)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


def approx_cut_points(df: DataFrame, cols_probs: Sequence[tuple[str, float]], accuracy: int = 10_000) -> dict:
    """Approximate quantiles as driver values, one aggregate for all of them."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), F.lit(p), accuracy).alias(f"q{i}") for i, (c, p) in enumerate(cols_probs)]
    row = df.agg(*aggs).first()
    return {cp: row[f"q{i}"] for i, cp in enumerate(cols_probs)}
