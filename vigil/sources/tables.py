"""Readers for the telemetry tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil import schema
from vigil.session import ensure_utc


def _read(spark: SparkSession, path: str, struct) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(struct).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder holding one parquet dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Stored metric points: time, metric, device, ip, value, unit, received_at."""
    return _read(spark, path, schema.POINTS)


def read_field_records(spark: SparkSession, path: str) -> DataFrame:
    """Field records exported from the point store: one row per point field."""
    return _read(spark, path, schema.FIELD_RECORDS)


def read_devices(spark: SparkSession, path: str) -> DataFrame:
    """Device inventory: device, ip, site, model, installed_at."""
    return _read(spark, path, schema.DEVICES)


def read_alert_queue(spark: SparkSession, path: str) -> DataFrame:
    """Published alert messages: msg_id, enqueued_at, queue, payload (JSON text)."""
    return _read(spark, path, schema.ALERT_QUEUE)


def read_alert_replies(spark: SparkSession, path: str) -> DataFrame:
    """Stored alert summaries: msg_id, replied_at, text."""
    return _read(spark, path, schema.ALERT_REPLIES)


def read_detect_requests(spark: SparkSession, path: str) -> DataFrame:
    """Stored detection requests: request_id, requested_at, bound texts, metric text, floor."""
    return _read(spark, path, schema.DETECT_REQUESTS)
