"""Ingest cleaning: quarantine of bad rows, range clamping, unit tagging and shaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.catalog import VALID_RANGES
from vigil.functions.numeric import is_finite, round2
from vigil.functions.units import metric_unit

_MICROS_PER_DAY = 86_400_000_000


def utc_date(time: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(_MICROS_PER_DAY)).cast("int"))


def clamp_value(metric: Column, value: Column) -> Column:
    """Reading clamped into its metric's valid range; unknown metrics, null, NaN and inf unchanged."""
    expr = None
    for name, (low, high) in VALID_RANGES.items():
        bounded = value
        if low is not None:
            bounded = F.when(value < F.lit(low), F.lit(low)).otherwise(bounded)
        if high is not None:
            bounded = F.when(value > F.lit(high), F.lit(high)).otherwise(bounded)
        cond = (metric == F.lit(name)) & is_finite(value)
        expr = F.when(cond, bounded) if expr is None else expr.when(cond, bounded)
    return expr.otherwise(value)


def is_bad_row(points: DataFrame) -> Column:
    """A landing row is bad when its metric is missing or its value is not a finite number."""
    return F.col("metric").isNull() | ~F.coalesce(is_finite(F.col("value")), F.lit(False))


def clean_points(points: DataFrame) -> DataFrame:
    """Good landing rows as stored: value clamped, unit recomputed, UTC ``date`` added."""
    return points.where(~is_bad_row(points)).select(
        "time", "metric", "device", "ip",
        clamp_value(F.col("metric"), F.col("value")).alias("value"),
        metric_unit(F.col("metric")).alias("unit"),
        "received_at",
        utc_date(F.col("time")).alias("date"),
    )


def bad_points(points: DataFrame) -> DataFrame:
    """Landing rows that go to quarantine, unchanged."""
    return points.where(is_bad_row(points))


def shape_points(tall: DataFrame, bulk: bool = True) -> DataFrame:
    """Stored-point shape of raw readings: unit from the metric, value rounded for bulk loads."""
    value = round2(F.col("value")) if bulk else F.col("value")
    return tall.select("time", "metric", "device", "ip", value.alias("value"),
                       metric_unit(F.col("metric")).alias("unit"))


def latest_per_identity(rows: DataFrame) -> DataFrame:
    """One row per (metric, device, ip, time): greatest received_at wins, then greatest value.

    Grouping treats null tags as equal to each other.  The winner is chosen with a
    partial aggregate, so repeated identities are collapsed before the shuffle.
    """
    best = F.max(F.struct("received_at", "value", "unit", "date")).alias("best")
    return (rows.groupBy("metric", "device", "ip", "time").agg(best)
            .select("time", "metric", "device", "ip", "best.value", "best.unit", "best.received_at", "best.date"))
