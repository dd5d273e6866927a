"""Report jobs: the batch report, its preview, counts, ISO times, log lines and JSON forms.

Each job runs batch detection over the whole point table with the default metrics
and floor, then shapes the anomalies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timefmt import iso_text
from vigil.jobs.detection import day_span, points_table
from vigil.operators import report
from vigil.plans import detect as detect_plan
from vigil.session import job_dir
from vigil.sinks.report import read_report, write_report


def _anomalies(spark: SparkSession, tables_dir: str):
    points = points_table(spark, tables_dir)
    start, end = day_span(points)
    return detect_plan.detect_anomalies(points, start, end), start, end


def detect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report row; the report document replaces the previous one as well."""
    points = points_table(spark, tables_dir)
    start, end = day_span(points)
    generated_at = dt.datetime.now(dt.timezone.utc)
    anomalies = detect_plan.run_detection(points, start, end, report_target=job_dir(spark, "report", tables_dir))
    return report.report_row(anomalies, start, end, generated_at)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest twenty anomalies of the whole span."""
    return report.preview(_anomalies(spark, tables_dir)[0])


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly counts of the whole span, overall and per severity."""
    return report.anomaly_count(_anomalies(spark, tables_dir)[0])


def latest_anomaly_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of the latest anomaly of the whole span."""
    return report.latest_time(_anomalies(spark, tables_dir)[0])


def iso_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 text of every anomaly time."""
    return report.with_iso(_anomalies(spark, tables_dir)[0])


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-layout log line of every anomaly."""
    return _anomalies(spark, tables_dir)[0].select("time", "metric", "device",
                                                   report.text_line("batch").alias("line"))


def watch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-layout log line of every anomaly."""
    return _anomalies(spark, tables_dir)[0].select("time", "metric", "device",
                                                   report.text_line("watch").alias("line"))


def anomaly_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anomaly as the JSON object published to the alert queue."""
    return _anomalies(spark, tables_dir)[0].select("time", "metric", "device",
                                                   report.anomaly_json().alias("json"))


def json_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report document of the whole span, written in place of the previous one and read back."""
    anomalies, start, end = _anomalies(spark, tables_dir)
    target = job_dir(spark, "json-report", tables_dir)
    write_report(anomalies, target, start, end)
    return read_report(spark, target)
