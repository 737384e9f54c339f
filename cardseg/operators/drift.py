"""How dated snapshots of the holder summary move away from a saved model and its data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardseg import FEATURES, KEY
from cardseg.operators.features import Scaler
from cardseg.operators.scoring import SegmentModel
from cardseg.operators.summaries import TS, complete_rows, expand_latest, latest_per_key
from cardseg.session import materialize

DATE = "snapshot_date"
# Rows of one range of values, which a task adds up in order.
RANGE_ROWS = 1_000_000


def complete_snapshots(snapshots: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per holder and date the latest delivery, if it is unambiguous and has every feature.

    The same rules as for the extract, applied to each date by itself.
    """
    latest = latest_per_key(snapshots, [KEY, DATE], TS)
    return complete_rows(expand_latest(latest, snapshots.columns, [KEY, DATE]), features)


def segment_shares(complete: DataFrame, model: SegmentModel) -> DataFrame:
    """Holders and their share per date and segment, for every segment of the model, held or not."""
    scored = model.score(complete, keep=(DATE,))
    held = [F.struct(F.lit(s).alias("segment"), F.count_if(F.col("segment") == s).alias("holders")) for s in range(len(model.centroids))]
    per_date = scored.groupBy(DATE).agg(F.count("*").alias("all"), F.array(*held).alias("held"))
    return per_date.select(DATE, "all", F.inline("held")).select(
        DATE, "segment", "holders", (F.col("holders") / F.col("all")).alias("share")
    )


def segment_periods(scored: DataFrame) -> DataFrame:
    """How long each holder stayed in a segment: one row per unbroken run of snapshots.

    ``scored`` has one row per holder and date. A date of the calendar, which has every date
    with any row, ends a run if the holder has no row there.
    """
    dates = [r[0] for r in scored.select(DATE).distinct().orderBy(DATE).collect()]  # one row per date
    calendar = [(day, i) for i, day in enumerate(dates)]
    places = F.broadcast(scored.sparkSession.createDataFrame(calendar, f"{DATE} DATE, place INT"))
    by_date = Window.partitionBy(KEY).orderBy(DATE)
    same = (F.lag("segment").over(by_date) == F.col("segment")) & (F.lag("place").over(by_date) == F.col("place") - 1)
    placed = scored.select(KEY, DATE, "segment").join(places, DATE)
    starts = placed.withColumn("starts", ~F.coalesce(same, F.lit(False)))
    runs = starts.withColumn("run", F.count_if("starts").over(by_date))
    return runs.groupBy(KEY, "run", "segment").agg(
        F.min(DATE).alias("valid_from"), F.max(DATE).alias("valid_to"), F.count("*").alias("snapshots")
    ).select(KEY, "segment", "valid_from", "valid_to", "snapshots", (F.col("valid_to") == F.lit(dates[-1] if dates else None)).alias("is_current"))


def feature_drift(baseline: DataFrame, complete: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per date and feature, how far the holders are from ``baseline``.

    ``ks`` is the two-sample Kolmogorov-Smirnov distance: the greatest difference between the
    shares of both groups at or below a value, over all values. ``mean_shift`` is the difference
    of the means in standard deviations of the baseline; null if that is 0 or unknown.

    Equal values are counted first, which takes the weight off common ones. The values of a
    feature are then cut into ranges of similar weight, and each range is added up in a task of
    its own, from what lies below it. Without a baseline there are no rows.
    """
    spark = baseline.sparkSession
    scaler = Scaler.fit(baseline, features)
    of_month = [F.avg(F.col(f).cast("double")).alias(f) for f in features]
    months = complete.groupBy(DATE).agg(F.count("*").alias("rows"), *of_month).orderBy(DATE).collect()  # one row per date
    schema = f"{DATE} DATE, feature STRING, ks DOUBLE, mean_shift DOUBLE"
    if not scaler.n or not months:
        return spark.createDataFrame([], schema)

    both = baseline.select(F.lit(None).cast("date").alias(DATE), *features).union(complete.select(DATE, *features))
    total = scaler.n + sum(m["rows"] for m in months)
    ranges = math.ceil(total / RANGE_ROWS)
    edges = [i / ranges for i in range(1, ranges)]
    cuts = {f: [] for f in features}
    if edges:
        found = both.agg(*[F.percentile_approx(F.col(f).cast("double"), edges, 20 * ranges).alias(f) for f in features]).first()
        cuts = {f: sorted(set(found[f])) for f in features}

    def entry(i: int, f: str) -> Column:
        value = F.col(f).cast("double")
        place = F.size(F.filter(F.array(*map(F.lit, cuts[f])), lambda cut: cut < value)) if cuts[f] else F.lit(0)
        return F.struct(F.lit(i).alias("position"), place.alias("range"), value.alias("value"))

    long = both.select(DATE, F.inline(F.array(*[entry(i, f) for i, f in enumerate(features)])))
    # One column of counts for the baseline, and one per date.
    groups = [F.col(DATE).isNull(), *[F.col(DATE) == F.lit(m[DATE]) for m in months]]
    names = [f"n{g}" for g in range(len(groups))]
    sizes = [scaler.n, *[m["rows"] for m in months]]
    key = ["position", "range"]
    counts = materialize(
        long.groupBy(*key, "value").agg(*[F.count_if(group).alias(name) for group, name in zip(groups, names)])
    )
    earlier = Window.partitionBy("position").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = (
        counts.groupBy(*key)
        .agg(*[F.sum(n).alias(n) for n in names])
        .select(*key, *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"below_{n}") for n in names])
    )
    upto = Window.partitionBy(*key).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.select(*key, *[F.sum(n).over(upto).alias(n) for n in names]).join(below, key)
    share = [(F.col(n) + F.col(f"below_{n}")) / F.lit(size) for n, size in zip(names, sizes)]
    distance = running.groupBy("position").agg(*[F.max(F.abs(s - share[0])).alias(n) for s, n in zip(share[1:], names[1:])])
    rows = []
    for r in distance.collect():  # one row per feature
        f, mean, std = features[r["position"]], scaler.means[r["position"]], scaler.stds[r["position"]]
        for month, name in zip(months, names[1:]):
            rows.append((month[DATE], f, r[name], (month[f] - mean) / std if std else None))
    return spark.createDataFrame(rows, schema)
