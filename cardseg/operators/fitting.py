"""Run several iterative fits in shared passes over the points.

Each round, every active fit hands over its current parameters (a few numbers) and
one Spark job evaluates all of them: ``mapInPandas`` scores each Arrow batch of
points with numpy and emits only per-cluster partial sums, and a ``groupBy`` adds
the partials of all tasks. A k-means sweep over eight k, or a full-data model with
its refit on the train split, costs one scan per round rather than one per fit.

Why numpy here and column expressions everywhere else: the parameters change every
round, and Spark inlines numeric literals into generated code, so a JVM expression
plan is re-generated and re-compiled per round (1.5 to 2.5 s per round for the
eight-k sweep, measured locally) while the arithmetic is trivial. The vectorised
kernel has no per-round compile, and its output is O(clusters) rows per task. Final
scoring uses the same formulas as Spark column expressions, compiled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardseg.session import ship_with_tasks


class IterativeFit(Protocol):
    where: Column | None

    def params(self) -> object | None:
        """Picklable parameters for the next round, or None when the fit is finished."""

    @staticmethod
    def kernel(params: object, values: np.ndarray) -> np.ndarray:
        """Partial sums of one batch (rows x columns, as doubles) as a flat vector; must not touch the fit."""

    def update(self, sums: np.ndarray | None) -> None:
        """Consume the summed partials of one round (None when no point was seen)."""


@contextmanager
def fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Pause adaptive execution for tiny global aggregates it cannot improve."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run(points: DataFrame, fits: Sequence[IterativeFit], coords: Sequence[str] = ("pc1", "pc2")) -> None:
    """Advance all fits until none asks for another round; kernels see the ``coords`` columns."""
    masks = [F.coalesce(f.where, F.lit(False)) if f.where is not None else F.lit(True) for f in fits]
    scan = points.select(
        *[F.col(c).cast("double").alias(f"v{j}") for j, c in enumerate(coords)],
        *[m.alias(f"w{i}") for i, m in enumerate(masks)],
    )
    width = len(coords)
    direct = scan.rdd.getNumPartitions() <= DIRECT_PARTIALS_MAX_TASKS
    with fixed_plans(points.sparkSession):
        while True:
            jobs = []
            for i, fit in enumerate(fits):
                p = fit.params()
                if p is not None:
                    jobs.append((i, fit.kernel, p))
            if not jobs:
                return
            sums = _round(scan, jobs, width, direct)
            for i, _, _ in jobs:
                fits[i].update(sums.get(i))


# Up to this many tasks, each task's partial sums go straight to the driver (one stage,
# like a tree aggregate of depth one); beyond it they are summed by a shuffle first.
DIRECT_PARTIALS_MAX_TASKS = 512


def _round(scan: DataFrame, jobs: list, width: int, direct: bool) -> dict[int, np.ndarray]:
    for _, kernel, _ in jobs:
        ship_with_tasks(kernel.__module__)

    def partials(batches):
        acc: dict[int, np.ndarray] = {}
        for b in batches:
            values = np.column_stack([b[f"v{j}"].to_numpy(dtype=float) for j in range(width)])
            for i, kernel, p in jobs:
                w = b[f"w{i}"].to_numpy(dtype=bool)
                part = kernel(p, values[w])
                acc[i] = part if i not in acc else acc[i] + part
        rows = [(i, j, float(v)) for i, vec in acc.items() for j, v in enumerate(vec)]
        yield pd.DataFrame(rows, columns=["fit", "slot", "value"]).astype({"fit": "int64", "slot": "int64"})

    parts = scan.mapInPandas(partials, "fit BIGINT, slot BIGINT, value DOUBLE")
    if not direct:
        parts = parts.groupBy("fit", "slot").agg(F.sum("value").alias("value"))
    out: dict[int, dict[int, float]] = {}
    for r in parts.collect():
        slots = out.setdefault(r["fit"], {})
        slots[r["slot"]] = slots.get(r["slot"], 0.0) + r["value"]
    return {i: np.array([v for _, v in sorted(slots.items())]) for i, slots in out.items()}


def one_pass(points: DataFrame, aggs: Sequence[Column]) -> Row:
    """A single global aggregate, planned without adaptive re-optimisation."""
    with fixed_plans(points.sparkSession):
        return points.agg(*aggs).first()
