"""Ingest jobs: cleaning, shaping and loading points into a date-partitioned store.

Jobs that write create a fresh store under the session's shared checkpoint folder
and return what they stored, read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import schema
from vigil.operators.ingest import clamp_value, shape_points as shape
from vigil.operators.sizing import sized_join
from vigil.session import run_dir
from vigil.sources import store as point_store
from vigil.sources.field_records import to_tall
from vigil.sources.points import metric_filter
from vigil.sources.tables import read_devices, read_field_records, read_points, table_path

_STRIP = r"^\s+|\s+$"


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_points(spark, table_path(tables_dir, "points"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_field_records(spark, table_path(tables_dir, "field_records"))


def clamp_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its value clamped into its metric's valid range."""
    clamped = clamp_value(F.col("metric"), F.col("value"))
    changed = F.coalesce(clamped != F.col("value"), F.lit(False))
    return _points(spark, tables_dir).select("time", "metric", "device", clamped.alias("value"),
                                             changed.alias("clamped"))


def shape_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-record readings shaped into stored points for a bulk load (values rounded)."""
    return shape(to_tall(_records(spark, tables_dir), keep_ip=True), bulk=True)


def enrich_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its inventory address, empty when the device is unknown."""
    devices = read_devices(spark, table_path(tables_dir, "devices")).select(
        "device", F.regexp_replace(F.col("ip"), _STRIP, "").alias("inventory_ip"))
    points = _points(spark, tables_dir).select("time", "metric", "device", "value")
    joined = sized_join(points, devices, "device", "left")
    return joined.select("time", "metric", "device", "value",
                         F.coalesce(F.col("inventory_ip"), F.lit("")).alias("inventory_ip"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point store and field-record export as one tall frame, tagged by source."""
    from_points = metric_filter(_points(spark, tables_dir), None).select(
        F.lit("points").alias("source"), "time", "metric", "device", "value")
    from_records = metric_filter(to_tall(_records(spark, tables_dir)), None).select(
        F.lit("field_records").alias("source"), "time", "metric", "device", "value")
    return from_points.unionByName(from_records)


def _store_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/store", f"{base}/quarantine"


def ingest_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk load of the point table into a fresh store; returns the stored rows."""
    store, quarantine = _store_paths(spark, "ingest")
    point_store.load_points(_points(spark, tables_dir), store, quarantine)
    return point_store.read_store(spark, store)


def point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored and quarantined by a bulk load of the point table."""
    store, quarantine = _store_paths(spark, "count")
    counts = point_store.load_points(_points(spark, tables_dir), store, quarantine)
    out = T.StructType([T.StructField("stored", T.LongType()), T.StructField("quarantined", T.LongType())])
    return spark.createDataFrame([(counts.stored, counts.quarantined)], out)


def replace_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store first loaded from the field-record export, then replaced by the point table."""
    store, quarantine = _store_paths(spark, "replace")
    earlier = shape(to_tall(_records(spark, tables_dir), keep_ip=True)).withColumn(
        "received_at", F.col("time"))
    point_store.load_points(earlier, store, quarantine)
    point_store.load_points(_points(spark, tables_dir), store, quarantine, replace=True)
    return point_store.read_store(spark, store)


def upsert_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point table merged into a fresh store twice; the second merge changes nothing."""
    store, quarantine = _store_paths(spark, "upsert")
    batch = _points(spark, tables_dir)
    point_store.merge_points(batch, store, quarantine)
    point_store.merge_points(batch, store, quarantine)
    return point_store.read_store(spark, store).select(*schema.POINTS.fieldNames())
