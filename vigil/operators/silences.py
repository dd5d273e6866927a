"""Silences: stretches without any report from a device, which no reading can reveal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.timefmt import ts_lit


def silences(points: DataFrame, now, gap: dt.timedelta = dt.timedelta(minutes=60)) -> DataFrame:
    """(device, start, end): neighbouring reports before ``now`` that lie more than ``gap`` apart.

    A device whose last report is older than ``gap`` at ``now`` is still silent: its ``end`` is null.
    Any row counts as a report, whatever its metric or value.  Names are compared exactly, and rows
    without a device are left out.

    Reports of one ``gap``-long stretch of the clock can't hold a silence, so only their first and
    last times are kept, before anything is shuffled.  The window then orders one row per device
    and stretch, however often a device reports.
    """
    length = F.lit(gap // dt.timedelta(microseconds=1))
    at = F.unix_micros("time")
    stretches = points.where(F.col("device").isNotNull() & (F.col("time") < ts_lit(now))).groupBy(
        "device", F.floor(at / length).alias("stretch")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    following = stretches.withColumn("next", F.lead("first").over(Window.partitionBy("device").orderBy("stretch")))
    quiet = F.coalesce("next", F.unix_micros(ts_lit(now))) - F.col("last") > length
    return following.where(quiet).select("device", F.timestamp_micros("last").alias("start"), F.timestamp_micros("next").alias("end"))
