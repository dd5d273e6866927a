"""Request parsing and point-store loads on rows built here."""

from __future__ import annotations

import datetime as dt

from vigil import schema
from vigil.sources import requests as req
from vigil.sources import store

NOW = dt.datetime(2025, 3, 20, 12, 0, 0)


def test_bounds_parse_only_exact_real_times(spark):
    texts = [("2025-03-05 17:00:00", None), ("2025-02-30 10:00:00", None), (" 2025-03-05 17:00:00", None),
             ("2025-03-05T17:00:00", None), (None, "2025-03-06 00:00:00"), ("2025/03/05 17:00:00", None)]
    rows = [(i, NOW, s, e, None, None) for i, (s, e) in enumerate(texts)]
    got = {r["request_id"]: r["ok"] for r in req.parse_bounds(spark.createDataFrame(rows, schema.DETECT_REQUESTS)).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: True, 5: False}
    windows = {r["request_id"]: (r["start"], r["end"])
               for r in req.default_window(spark.createDataFrame(rows, schema.DETECT_REQUESTS)).collect()}
    assert windows[0] == (dt.datetime(2025, 3, 5, 17), dt.datetime(2025, 3, 20, 12))
    assert windows[4] == (dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 6))


def test_metric_lists(spark):
    texts = [None, "", " b ,a, b ,", " , ,", "Cpu,cpu"]
    rows = [(i, NOW, None, None, t, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schema.DETECT_REQUESTS)
    from pyspark.sql import functions as F
    got = {r["request_id"]: r["m"] for r in df.select("request_id", req.metric_list(F.col("metrics_text")).alias("m")).collect()}
    assert got[0] == got[1] == sorted(got[0]) and len(got[0]) == 6
    assert got[2] == ["a", "b"] and got[3] == [] and got[4] == ["Cpu", "cpu"]


def _batch(spark, rows):
    return spark.createDataFrame(rows, schema.POINTS)


def test_merge_is_idempotent_and_order_free(spark, scratch):
    t = dt.datetime(2025, 3, 10, 1, 0, 0)
    r1, r2 = t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=2)
    rows = [(t, "cpu_utilization", "a", None, 50.0, "%", r1), (t, "cpu_utilization", "a", None, 60.0, "%", r2),
            (t, "cpu_utilization", "a", None, 70.0, "%", r2), (t, "cpu_utilization", None, None, 120.0, "%", r1),
            (t, "cpu_utilization", "a", None, float("nan"), "%", r1)]
    one = f"{scratch}/one"
    store.merge_points(_batch(spark, rows), one, f"{scratch}/q1")
    store.merge_points(_batch(spark, rows), one, f"{scratch}/q1")
    two = f"{scratch}/two"
    store.merge_points(_batch(spark, rows[3:]), two, f"{scratch}/q2")
    store.merge_points(_batch(spark, rows[:3]), two, f"{scratch}/q2")
    def key(r):
        return (r["device"] or "", r["value"])

    a = sorted(store.read_store(spark, one).collect(), key=key)
    b = sorted(store.read_store(spark, two).collect(), key=key)
    assert [(r["device"], r["value"]) for r in a] == [(None, 100.0), ("a", 70.0)]
    assert a == b


def test_replace_empties_every_partition(spark, scratch):
    early = [(dt.datetime(2025, 3, 1, 5), "latency_ms", "a", None, 10.0, None, dt.datetime(2025, 3, 1, 5))]
    late = [(dt.datetime(2025, 3, 9, 5), "latency_ms", "a", None, -4.0, None, dt.datetime(2025, 3, 9, 5)),
            (dt.datetime(2025, 3, 9, 6), None, "a", None, 4.0, None, dt.datetime(2025, 3, 9, 6))]
    target, quarantine = f"{scratch}/store", f"{scratch}/quarantine"
    store.load_points(_batch(spark, early), target, quarantine)
    counts = store.load_points(_batch(spark, late), target, quarantine, replace=True)
    assert (counts.stored, counts.quarantined) == (1, 1)
    rows = store.read_store(spark, target).collect()
    assert [(r["date"], r["value"], r["unit"]) for r in rows] == [(dt.date(2025, 3, 9), 0.0, "ms")]
