"""Metric name to unit label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.catalog import METRIC_UNITS, UNKNOWN_UNIT


def metric_unit(metric: Column) -> Column:
    """Unit of a metric name by exact match; any other name (or null) is 'unknown'."""
    expr = None
    for unit in dict.fromkeys(METRIC_UNITS.values()):
        names = [m for m, u in METRIC_UNITS.items() if u == unit]
        cond = metric.isin(names)
        expr = F.when(cond, F.lit(unit)) if expr is None else expr.when(cond, F.lit(unit))
    return expr.otherwise(F.lit(UNKNOWN_UNIT))
