"""Status of every device of a fleet, from the inventory, the point table and the anomalies found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.incidents import SEVERITIES


def fleet_status(points: DataFrame, devices: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row per inventory device and per device that only reports; names are compared exactly.

    Points and anomalies are counted per device before any join, so only rows per device meet.
    """
    seen = points.where("device IS NOT NULL").groupBy("device").agg(
        F.max("time").alias("last_seen"), F.count("*").alias("points"))
    found = anomalies.where("device IS NOT NULL").groupBy("device").agg(
        *(F.count_if(F.col("severity") == F.lit(s)).alias(s) for s in SEVERITIES))
    listed = devices.select("device", F.lower(F.trim("site")).alias("site"), F.lit(True).alias("listed"))
    joined = listed.join(seen, "device", "full").join(found, "device", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("points", "critical", "major", "minor")]
    return joined.select("device", F.coalesce("listed", F.lit(False)).alias("listed"), "site", "last_seen", *counts)
