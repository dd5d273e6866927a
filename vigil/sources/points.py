"""Scans and filters over the point table: time range, metric set and usable values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.catalog import DEFAULT_METRICS
from vigil.functions.numeric import is_finite
from vigil.functions.timefmt import ts_lit


def metric_set(metrics: Iterable[str] | None) -> list[str]:
    """The requested metric names once each, in first-seen order; None means the defaults."""
    if metrics is None:
        return list(DEFAULT_METRICS)
    return list(dict.fromkeys(m for m in metrics if m is not None))


def in_window(time: Column, start, end) -> Column:
    """``start <= time < end``; a missing bound leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (time >= ts_lit(start))
    if end is not None:
        cond = cond & (time < ts_lit(end))
    return cond


def range_scan(points: DataFrame, start, end, time_col: str = "time") -> DataFrame:
    """Points with start <= time < end; the filter reaches the parquet scan."""
    return points.where(in_window(F.col(time_col), start, end))


def in_metrics(metric: Column, metrics: Iterable[str] | None) -> Column:
    """Exact-name membership in the metric set; an empty set matches nothing."""
    names = metric_set(metrics)
    if not names:
        return F.lit(False)
    return metric.isin(names)


def metric_filter(points: DataFrame, metrics: Iterable[str] | None) -> DataFrame:
    """Points of the requested metrics, each metric read once however often it is listed."""
    return points.where(in_metrics(F.col("metric"), metrics))


def valid_values(points: DataFrame) -> DataFrame:
    """Points whose value is present and finite (negative or out-of-range values stay)."""
    return points.where(is_finite(F.col("value")))


def detection_input(points: DataFrame, start=None, end=None, metrics=None) -> DataFrame:
    """The tall frame detection scores: window, metric set and finite value applied."""
    return (
        points.where(in_window(F.col("time"), start, end) & in_metrics(F.col("metric"), metrics)
                     & is_finite(F.col("value")))
        .select("time", "metric", "device", "value")
    )
