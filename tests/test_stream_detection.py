"""Streaming detection on rows built here: what it holds between batches, late points, retries."""

from __future__ import annotations

import datetime as dt

from vigil import schema
from vigil.streaming.detect import Detector

START = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def readings(spark, rows):
    """Made-up readings ``(days after the start, value)`` of one device."""
    return spark.createDataFrame([(START + day * DAY, "latency_ms", "r1", "", value, "ms", START) for day, value in rows], schema.POINTS)


def found(spark, target):
    return sorted(((r.time - START.replace(tzinfo=None)) / DAY, r.baseline_mean) for r in spark.read.parquet(target).collect())


def test_late_points_count_in_later_baselines_only(spark, scratch):
    detector = Detector(f"{scratch}/found", f"{scratch}/state", 2 * DAY, DAY, DAY / 24)
    detector(readings(spark, [(0.25, 200.0), (1.25, 300.0)]), 0)
    assert found(spark, f"{scratch}/found") == [(0.25, 200.0)]
    for _ in range(2):
        detector(readings(spark, [(0.5, 400.0), (2.5, 1.0)]), 1)
    assert found(spark, f"{scratch}/found") == [(0.25, 200.0), (1.25, 300.0)]
