"""Silences, chart data and fault trials at their limits, on rows built here."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from vigil.operators.faults import fault_coverage
from vigil.operators.silences import silences

POINTS = "time timestamp, metric string, device string, value double"
DAY = dt.datetime(2025, 3, 10)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def test_silence_is_longer_than_the_gap(spark):
    second = 1 / 60
    times = {"exact": [0, 60, 120], "over": [0, 60 + second, 100, 100], "still": [5], "Over": [119], None: [0]}
    rows = [(at(m), "cpu_utilization", device, None) for device, minutes in times.items() for m in minutes]
    rows.append((at(121), "cpu_utilization", "still", 1.0))  # at the clock or later: not known yet
    found = {tuple(r) for r in silences(spark.createDataFrame(rows, POINTS), at(121)).collect()}
    assert found == {("over", at(0), at(60 + second)), ("still", at(5), None)}
    assert silences(spark.createDataFrame([], POINTS), at(121)).collect() == []


@pytest.mark.parametrize("values", [[10.0], [10.0, 20.0], [0.0] * 30, [10.0, *[20.0] * 40], [10.1, *[20.2] * 40], [40.0 + k % 3 for k in range(60)]])
def test_trials_equal_recomputed_baselines(spark, values):
    found = {"spike": 0, "drop": 0}
    for k, value in enumerate(values):
        for fault, factor in (("spike", 2.0), ("drop", 0.7)):
            faulty = value * factor
            series = [*values[:k], faulty, *values[k + 1:]]
            deviation = statistics.stdev(series) if len(set(series)) > 1 else 0.0
            found[fault] += faulty >= 150 or deviation > 0 and abs(faulty - statistics.mean(series)) >= 3 * max(deviation, 1e-6)
    rows = [(at(k), "latency_ms", "a", value) for k, value in enumerate(values)]
    got = {r.fault: (r.trials, r.found) for r in fault_coverage(spark.createDataFrame(rows, POINTS)).collect()}
    assert got == {fault: (len(values), count) for fault, count in found.items()}


def test_trials_without_a_device_meet_fixed_limits(spark):
    rows = [(at(0), "packet_loss", None, 0.0), (at(0), "cpu_utilization", None, 75.0), (at(0), "cpu_utilization", None, -40.0)]
    got = {tuple(r) for r in fault_coverage(spark.createDataFrame(rows, POINTS)).collect()}
    assert got == {("packet_loss", "spike", 1, 1), ("cpu_utilization", "spike", 2, 1), ("cpu_utilization", "drop", 2, 0)}
