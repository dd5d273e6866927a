"""The report row, the written JSON document and the log forms agree with each other."""

from __future__ import annotations

import datetime as dt
import json

from vigil import schema
from vigil.operators import report
from vigil.plans.detect import detect_anomalies
from vigil.sinks.report import read_report, write_report

T0 = dt.datetime(2025, 3, 10, 0, 0, 0)


def sample(spark):
    rows = [(T0 + dt.timedelta(minutes=m), "cpu_utilization", d, None, v, None, T0)
            for m, d, v in [(5, "b", 95.0), (5, "a", 96.0), (5, "a", 96.0), (1, None, 97.5),
                            (7, "c", 91.123456)]]
    rows.append((T0 + dt.timedelta(minutes=9, microseconds=1500), "packet_loss", "a", None, 3.0, None, T0))
    return detect_anomalies(spark.createDataFrame(rows, schema.POINTS), T0, T0 + dt.timedelta(days=1))


def test_report_row_orders_and_document_round_trips(spark, scratch):
    anomalies = sample(spark)
    made = dt.datetime(2025, 3, 11, tzinfo=dt.timezone.utc)
    row = report.report_row(anomalies, T0, T0 + dt.timedelta(days=1), made).first()
    keys = [(a["time"], a["metric"], a["device"]) for a in row["anomalies"]]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], "" if k[2] is None else "1" + k[2]))
    assert len(keys) == 6 and keys[0][2] is None
    write_report(anomalies, scratch + "/report", T0, T0 + dt.timedelta(days=1), made)
    write_report(anomalies, scratch + "/report", T0, T0 + dt.timedelta(days=1), made)
    doc = json.loads(read_report(spark, scratch + "/report").first()["document"])
    assert doc["start"] == "2025-03-10T00:00:00+00:00" and doc["generated_at"] == "2025-03-11T00:00:00+00:00"
    assert [a["device"] for a in doc["anomalies"]] == [a["device"] for a in row["anomalies"]]
    assert doc["anomalies"][-1]["time"] == "2025-03-10T00:09:00.001500+00:00"
    assert doc["anomalies"][0]["context"] == {"hour": 0}


def test_empty_report_is_one_row_with_an_empty_list(spark, scratch):
    empty = sample(spark).limit(0)
    row = report.report_row(empty, T0, T0, T0).collect()
    assert len(row) == 1 and row[0]["anomalies"] == []
    write_report(empty, scratch + "/empty", T0, T0)
    assert json.loads(read_report(spark, scratch + "/empty").first()["document"])["anomalies"] == []


def test_lines_json_and_counts(spark):
    anomalies = sample(spark)
    lines = {r["line"] for r in anomalies.select(report.text_line("batch").alias("line")).collect()}
    assert "2025-03-10T00:01:00+00:00 None cpu_utilization critical value=97.50 z=0.00 -> CPU >=90%" in lines
    watch = anomalies.select(report.text_line("watch").alias("line")).first()["line"]
    assert watch.startswith("[A] 2025-03-10T") and " v=" in watch and " | " in watch
    obj = json.loads(anomalies.where("device IS NULL").select(report.anomaly_json().alias("j")).first()["j"])
    assert list(obj) == ["metric", "device", "time", "unit", "severity", "reason", "value", "baseline_mean",
                         "baseline_std", "zscore", "context"]
    assert obj["device"] is None
    counts = report.anomaly_count(anomalies).first()
    assert (counts["total"], counts["critical"], counts["major"], counts["minor"]) == (6, 6, 0, 0)
    assert report.preview(anomalies, 2).count() == 2
