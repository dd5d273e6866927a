"""Incidents: anomalies of one device that lie close in time, whatever their metric."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = ("minor", "major", "critical")


def incidents(anomalies: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=60)) -> DataFrame:
    """(device, start, end, anomalies, metrics, severity): a pause longer than ``gap`` starts a new incident.

    Anomalies of one ``gap``-long stretch of the clock always belong together, so they are
    summed up first.  The window then orders one row per device and stretch, which the time
    span bounds, however many anomalies a device has.  Anomalies without a device form a
    group of their own.
    """
    length = gap // dt.timedelta(microseconds=1)
    at = F.unix_micros("time")
    rank = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity"))
    stretches = anomalies.groupBy("device", F.floor(at / F.lit(length)).alias("stretch")).agg(
        F.min(at).alias("start"), F.max(at).alias("end"), F.count("*").alias("anomalies"),
        F.collect_set("metric").alias("metrics"), F.max(rank).alias("rank"))
    order = Window.partitionBy("device").orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("end").over(order) > F.lit(length), F.lit(True))
    numbered = stretches.withColumn("opens", opens).withColumn("incident", F.count_if("opens").over(order))
    return numbered.groupBy("device", "incident").agg(
        F.timestamp_micros(F.min("start")).alias("start"), F.timestamp_micros(F.max("end")).alias("end"),
        F.sum("anomalies").alias("anomalies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("metrics")))).alias("metrics"),
        F.element_at(F.array(*map(F.lit, SEVERITIES)), F.max("rank").cast("int")).alias("severity")).drop("incident")
