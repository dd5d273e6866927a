"""Daily catch-up: anomalies of each day's batch detection that the live watch never passed on.

The watch judges an hour at a time and its cursor never goes back, so late readings and findings that
only stand out against a whole day escape it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.catalog import DEFAULT_STD_FLOOR
from vigil.operators.report import anomaly_json
from vigil.plans.detect import detect
from vigil.sinks.batches import DAY, append_ticks
from vigil.sources.points import detection_input

SOURCE = "catch-up"


def daily_detection(points: DataFrame, metrics: Iterable[str] | None = None, floor=DEFAULT_STD_FLOOR) -> DataFrame:
    """``run`` and the anomaly columns: the detection of the 24 hours before every UTC midnight.

    Each day is judged as if detection had been called without bounds at its end, all of them in one pass.
    """
    at = F.unix_micros("time")
    midnight = F.timestamp_micros(at - F.pmod(at, F.lit(DAY)) + F.lit(DAY))
    return detect(detection_input(points, metrics=metrics).withColumn("run", midnight), scope=["run"], floor=floor)


def missed(found: DataFrame, passed_on: DataFrame) -> DataFrame:
    """Rows of ``found`` of which ``passed_on`` has none with the same metric, device, time and value.

    Null devices equal each other; repeated rows are all kept.
    """
    known = passed_on.select("metric", "device", "time", "value").distinct()
    same = found["device"].eqNullSafe(known["device"])
    for name in ("metric", "time", "value"):
        same = same & (found[name] == known[name])
    return found.join(known, same, "left_anti")


def publish_missed(anomalies: DataFrame, outbox: str) -> None:
    """Publish missed anomalies to the alert outbox; a run that is there already is not published again."""
    append_ticks(anomalies.select(F.col("run").alias("tick"), "metric", "device", "time", anomaly_json().alias("payload")), outbox, source=SOURCE)
