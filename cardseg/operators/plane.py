"""The principal-component plane every segment model works in.

``build_plane`` runs the shared front of every segmentation: current row per
holder, complete holders, one aggregate for the scaler and covariance, the two
components, and the projected points. The points (key, pc1, pc2 and the columns
reports order segments by) are written once to the shared checkpoint folder, so
iterative fits re-read a narrow table instead of re-running the deduplication
shuffle, and an executor loss never sends them back to the raw extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardseg import FEATURES, KEY
from cardseg.operators import summaries
from cardseg.operators.features import Components, FeatureMoments, Scaler, feature_moments
from cardseg.session import materialize


@dataclass
class Plane:
    complete: DataFrame
    moments: FeatureMoments
    scaler: Scaler
    components: Components
    points: DataFrame
    latest: DataFrame | None = None

    def row_counts(self) -> DataFrame:
        """Rows before and after cleaning, from the materialised per-holder state (no rescan)."""
        if self.latest is None:
            raise ValueError("the plane was built without its per-holder state")
        return summaries.counts_from_latest(self.latest)


def project(df: DataFrame, scaler: Scaler, components: Components, keep: Sequence[str] = ()) -> DataFrame:
    """Key, pc1, pc2 (and ``keep``) of every row, computed from the raw features."""
    pcs = components.projection(scaler)
    return df.select(KEY, *[p.alias(f"pc{i + 1}") for i, p in enumerate(pcs)], *keep)


def require_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Refuse feature columns that are missing or not numeric (say, a CSV column read as text)."""
    types = dict(df.dtypes)
    bad = [f for f in features if f not in types or not isinstance(df.schema[f].dataType, NumericType)]
    if bad:
        raise ValueError(f"feature columns must be numeric: {', '.join(bad)}")


def fit_plane(complete: DataFrame, features: Sequence[str] = FEATURES) -> tuple[FeatureMoments, Scaler, Components]:
    moments = feature_moments(complete, features)
    scaler = Scaler.from_moments(moments)
    return moments, scaler, Components.from_moments(moments, scaler)


def build_plane(
    raw: DataFrame,
    keep: Sequence[str] = ("PURCHASES",),
    features: Sequence[str] = FEATURES,
    persist: bool = True,
) -> Plane:
    """Clean the extract, fit scaler and components, and materialise the points.

    The per-holder state (latest row, whether it is unambiguous, delivery count) is
    materialised once; current and complete rows, the row counts and the projection
    all read that copy instead of re-running the de-duplication shuffle.
    """
    require_numeric(raw, features)
    latest = summaries.latest_per_key(raw, KEY, summaries.TS)
    if persist:
        latest = materialize(latest)
    current = summaries.expand_latest(latest, raw.columns, [KEY])
    complete = summaries.complete_rows(current, features)
    moments, scaler, components = fit_plane(complete, features)
    points = project(complete, scaler, components, keep)
    if persist:
        points = materialize(points)
    return Plane(complete, moments, scaler, components, points, latest)


