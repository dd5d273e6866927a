"""Boundary cases of the detection rules on small series built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vigil import schema
from vigil.plans.detect import detect_anomalies

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)


def points(spark, rows):
    """rows: (minutes after T0, metric, device, value)."""
    data = [(T0 + dt.timedelta(minutes=m), metric, device, None, value, None, T0) for m, metric, device, value in rows]
    return spark.createDataFrame(data, schema.POINTS)


def run(spark, rows, **kw):
    df = detect_anomalies(points(spark, rows), T0, T0 + dt.timedelta(days=1), **kw)
    return sorted(df.collect(), key=lambda r: (r["time"], r["metric"], r["device"] or ""))


def test_limits_compare_the_rounded_value(spark):
    got = run(spark, [(0, "cpu_utilization", "a", 89.996), (1, "cpu_utilization", "a", 89.994),
                      (2, "connections_active", "b", 4999.995), (3, "connections_active", "b", 5000.0),
                      (4, "packet_loss", "c", 1.995), (5, "latency_ms", "d", 149.994)])
    assert [(r["metric"], r["value"], r["severity"], r["reason"]) for r in got] == [
        ("cpu_utilization", 90.0, "critical", "CPU >=90%"),
        ("connections_active", 5000.0, "major", "connections surge"),
        ("packet_loss", 2.0, "critical", "loss >=2%"),
    ]


def test_octet_prefix_is_literal_and_case_sensitive(spark):
    got = run(spark, [(0, "if_octets_total", "a", 6e7), (1, "ifXoctets_in", "a", 6e7), (2, "IF_OCTETS_IN", "a", 6e7)],
              metrics=["if_octets_total", "ifXoctets_in", "IF_OCTETS_IN"])
    assert [r["metric"] for r in got] == ["if_octets_total"]
    assert got[0]["reason"] == "bandwidth very high" and got[0]["unit"] == "unknown"


def test_point_is_part_of_its_own_baseline(spark):
    # Ten equal readings and one spike: the spike's z is (n-1)/sqrt(n) = 3.015 at most, so only 'major'.
    rows = [(m, "latency_ms", "a", 10.0) for m in range(10)] + [(10, "latency_ms", "a", 100.0)]
    got = run(spark, rows)
    assert len(got) == 1
    assert got[0]["severity"] == "major" and got[0]["reason"] == "z>=3 spike"
    assert got[0]["zscore"] == 3.02


def test_constant_series_has_no_zscore_and_null_device_keeps_limits(spark):
    rows = [(m, "packet_loss", "a", 5.0) for m in range(3)] + [(5, "packet_loss", None, 3.0), (6, "packet_loss", None, 90.0)]
    got = run(spark, rows)
    assert len(got) == 5
    for r in got:
        assert r["baseline_std"] == 0.0 and r["zscore"] == 0.0 and r["severity"] == "critical"
    assert {r["baseline_mean"] for r in got if r["device"] is None} == {0.0}
    assert {r["baseline_mean"] for r in got if r["device"] == "a"} == {5.0}


def test_nan_and_infinity_never_fire_nor_shape_baselines(spark):
    rows = [(m, "cpu_utilization", "a", 50.0 + m) for m in range(5)]
    rows += [(10, "cpu_utilization", "a", float("nan")), (11, "cpu_utilization", "a", float("inf"))]
    assert run(spark, rows) == []


def test_severity_is_highest_and_reasons_keep_rule_order(spark):
    # A night CPU reading: far above its series (z >= 4), above 90 and a night spike at once.
    rows = [(m, "cpu_utilization", "a", 20.0 + (m % 3)) for m in range(30)]
    night = T0.replace(hour=2)
    data = points(spark, rows).unionByName(points(spark, []).sparkSession.createDataFrame(
        [(night, "cpu_utilization", "a", None, 99.0, None, T0)], schema.POINTS))
    got = detect_anomalies(data, T0.replace(hour=0), T0 + dt.timedelta(days=1)).where(F.col("value") == 99.0).collect()
    assert len(got) == 1
    assert got[0]["severity"] == "critical" and got[0]["hour"] == 2
    assert got[0]["reason"].startswith("z>=4 spike vs mean ")
    assert got[0]["reason"].endswith("; CPU >=90%; night CPU spike")


def test_empty_window_gives_full_schema(spark):
    df = detect_anomalies(points(spark, [(0, "cpu_utilization", "a", 99.0)]), T0 + dt.timedelta(days=2),
                          T0 + dt.timedelta(days=3))
    assert df.count() == 0
    assert df.columns == list(schema.ANOMALY_COLUMNS)


def test_window_is_half_open(spark):
    data = points(spark, [(0, "cpu_utilization", "a", 95.0), (60, "cpu_utilization", "a", 95.0)])
    got = detect_anomalies(data, T0, T0 + dt.timedelta(minutes=60)).collect()
    assert [r["time"] for r in got] == [T0]
