"""Archiving as a job over the point table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.jobs.detection import points_table
from vigil.session import run_dir
from vigil.sources.archive import PointArchive, store_raw

NOW = "2025-03-31 00:00:00"


def archive_points(spark: SparkSession, tables_dir: str, now: str = NOW, target: str | None = None) -> DataFrame:
    """Hourly statistics of all points that are older than a week at ``now``.

    Stores the point table in a fresh store below ``target`` first; afterwards that holds the last week only.
    """
    base = target or run_dir(spark, "archive")
    store_raw(points_table(spark, tables_dir), f"{base}/store")
    archive = PointArchive(spark, f"{base}/store", f"{base}/archive")
    archive.archive(now)
    return archive.hours()
