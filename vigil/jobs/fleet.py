"""Fleet jobs over the whole point table: incidents, device status, silences and the detector's coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil import schema
from vigil.jobs.archive import NOW
from vigil.jobs.detection import day_span, points_table
from vigil.operators import faults, fleet, incidents, silences
from vigil.plans.detect import detect_anomalies
from vigil.sources.points import detection_input
from vigil.sources.tables import table_path


def anomaly_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per incident: anomalies of a device with pauses of at most an hour."""
    points = points_table(spark, tables_dir)
    return incidents.incidents(detect_anomalies(points, *day_span(points)))


def fleet_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site, last report, points and anomalies of every device, silent and unlisted ones included."""
    points = points_table(spark, tables_dir)
    devices = spark.read.schema(schema.DEVICES).parquet(table_path(tables_dir, "devices"))
    return fleet.fleet_status(points, devices, detect_anomalies(points, *day_span(points)))


def device_silences(spark: SparkSession, tables_dir: str, now: str = NOW) -> DataFrame:
    """When each device fell silent for more than an hour, and when it came back."""
    return silences.silences(points_table(spark, tables_dir), now)


def fault_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric and typical fault, how many readings it was tried on and how often detection would find it."""
    return faults.fault_coverage(detection_input(points_table(spark, tables_dir)))
