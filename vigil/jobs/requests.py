"""Jobs over the stored detection requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans.requests import detect_per_request as detect_requests_plan
from vigil.session import run_dir
from vigil.sources import requests as req
from vigil.sources.tables import read_detect_requests, read_points, table_path

log = logging.getLogger(__name__)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_detect_requests(spark, table_path(tables_dir, "detect_requests"))


def parse_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed window bounds of every request and whether they all parse."""
    return req.parse_bounds(_requests(spark, tables_dir))


def default_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved window of every request with parsable bounds."""
    return req.default_window(_requests(spark, tables_dir))


def metric_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric set selected by every request."""
    requests = _requests(spark, tables_dir)
    return requests.select("request_id", req.metric_list(F.col("metrics_text")).alias("metrics"))


def detect_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies of every stored request; rejected requests are written beside the run and logged."""
    points = read_points(spark, table_path(tables_dir, "points"))
    anomalies, rejected = detect_requests_plan(points, _requests(spark, tables_dir))
    target = run_dir(spark, "rejected-requests")
    rejected.write.mode("overwrite").parquet(target)
    count = spark.read.parquet(target).count()
    if count:
        log.warning("%d detection requests have bounds that do not parse; see %s", count, target)
    return anomalies
