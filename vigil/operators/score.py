"""Attach series baselines to points and compute z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.catalog import DEFAULT_STD_FLOOR
from vigil.operators.baseline import SERIES_KEYS, compute_baselines, guarded_baselines
from vigil.operators.sizing import sized_join


def zscore_columns(scored: DataFrame) -> DataFrame:
    """Add ``z = (value - mean) / s`` from the unrounded value; null when s is null."""
    return scored.withColumn("z", F.when(F.col("s").isNotNull(), (F.col("value") - F.col("mean")) / F.col("s")))


def score_points(points: DataFrame, baselines: DataFrame | None = None, scope: Sequence[str] = (),
                 floor=DEFAULT_STD_FLOOR, broadcast="auto") -> DataFrame:
    """Points with their series' ``mean``, guarded ``s`` and ``z``.

    ``baselines`` default to those of ``points`` itself (a point is part of its own
    baseline).  A baseline table computed elsewhere, for example on an earlier
    period, can be passed instead; it needs (scope..., metric, device, mean, std)
    and may carry a per-row ``floor`` column, which then replaces ``floor``.
    The left equi-join gives a null device, or a series without baseline, null
    statistics.
    """
    if baselines is None:
        baselines = compute_baselines(points, scope)
    floor_col = F.col("floor") if "floor" in baselines.columns else floor
    stats = guarded_baselines(baselines, floor_col).select(*scope, *SERIES_KEYS, "mean", "s")
    joined = sized_join(points, stats, [*scope, *SERIES_KEYS], "left", broadcast=broadcast)
    return zscore_columns(joined)
