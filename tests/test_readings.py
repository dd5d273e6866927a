"""Means over readings of any size, strict alert payloads, and windows in other time zones."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from vigil.functions.numeric import exact_mean
from vigil.plans.requests import detect_per_request


@pytest.mark.parametrize("values, mean", [
    ([1e30, 3e30], 2e30), ([3e-11, 5e-11], 4e-11), ([27.5, 27.51], 27.505), ([1e30, 1.0, None], 5e29)])
def test_every_finite_reading_counts(spark, values, mean):
    rows = spark.createDataFrame([(v,) for v in values], "value double")
    assert rows.agg(exact_mean(F.col("value"))).first()[0] == pytest.approx(mean, rel=1e-12)


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def process_zone(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield
    os.environ["TZ"] = before or "UTC"
    time.tzset()


def test_request_windows_ignore_the_process_time_zone(spark, process_zone):
    noon = dt.datetime(2025, 3, 10, 12, 30, tzinfo=dt.timezone.utc)
    points = spark.createDataFrame([(noon, "cpu_utilization", "r1", "", 95.0, "%", noon)],
                                   "time timestamp, metric string, device string, ip string, value double, unit string, received_at timestamp")
    requests = spark.createDataFrame([(1, noon, "2025-03-10 12:00:00", "2025-03-10 13:00:00", None, None)],
                                     "request_id long, requested_at timestamp, start_text string, end_text string, metrics_text string, std_floor double")
    assert detect_per_request(points, requests)[0].count() == 1
