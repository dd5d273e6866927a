"""Per-series baselines: mean and sample standard deviation, and the guarded deviation.

A baseline is a grouped aggregate over (scope..., metric, device).  Spark runs it as
a partial aggregate on every scan task followed by a shuffle of the partial
buffers only, so a series holding a third of all points still costs one small
buffer per task.  Points with a null device form no series (they still meet the
fixed-limit rules).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.catalog import DEFAULT_STD_FLOOR
from vigil.functions.numeric import exact_mean

SERIES_KEYS = ("metric", "device")


def compute_baselines(points: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """(scope..., metric, device, n, mean, std) over the finite values of ``points``.

    ``mean`` comes from an exact decimal sum; ``std`` divides by n - 1 and is null
    for a one-point series.  Rows with a null
    device are left out.
    """
    keys = [*scope, *SERIES_KEYS]
    return (
        points.where(F.col("device").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n"),
            exact_mean(F.col("value")).alias("mean"),
            F.stddev_samp("value").alias("std"),
        )
    )


def guard_std(std: Column, floor) -> Column:
    """Guarded deviation: null when std is zero or missing, otherwise at least ``floor``.

    A zero deviation is never raised to the floor, so a constant series gets no z-score.
    """
    floor = floor if isinstance(floor, Column) else F.lit(float(floor))
    return F.when(std > 0, F.greatest(std, floor))


def guarded_baselines(baselines: DataFrame, floor=DEFAULT_STD_FLOOR) -> DataFrame:
    """Baselines with the guarded deviation ``s`` added."""
    return baselines.withColumn("s", guard_std(F.col("std"), floor))
