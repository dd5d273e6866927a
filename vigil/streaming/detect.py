"""Streaming detection over sliding event-time windows.

Windows are ``lookback`` long and slide by ``interval`` from 1970-01-01 UTC.  Each
point is judged once, against the window whose last slide holds it, i.e. the
window ending at the first multiple of ``interval`` after the point.  A window is emitted once
it is closed: when the latest time seen is ``delay`` past its end.  Points that arrive after that are
not judged any more; they still count in the baselines of later windows.

Every micro-batch adds its points to a table by day, then judges all windows that it has closed by batch
detection over that table.  No point is held in memory between batches, a busy series is
no task of its own, and a batch that closes no window costs no more than storing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import schema
from vigil.catalog import DEFAULT_STD_FLOOR
from vigil.operators.baseline import compute_baselines
from vigil.plans.detect import detect
from vigil.sinks.arrivals import read_arrivals, store_arrivals
from vigil.sinks.batches import BATCH, read_or_empty, write_batch
from vigil.sources.points import detection_input
from vigil.streaming.sources import run

_TALL = T.StructType([schema.POINTS[c] for c in ("time", "metric", "device", "value")])
_PROGRESS = T.StructType([T.StructField(c, T.LongType()) for c in ("latest", "closed", BATCH)])


def _duration(delta: dt.timedelta) -> str:
    return f"{int(delta.total_seconds())} seconds"


def window_anomalies(points: DataFrame, lookback: dt.timedelta, interval: dt.timedelta,
                     after: int | None, until: int, floor=DEFAULT_STD_FLOOR) -> DataFrame:
    """Flat anomaly columns plus ``window_end`` for the windows that end past ``after`` and not past ``until``.

    ``points`` is a tall frame with finite values; the bounds are epoch microseconds, and without
    ``after`` every earlier window counts.
    """
    def ending(*window: str) -> DataFrame:
        ends = points.select("*", F.window("time", *window)["end"].alias("window_end"))
        end = F.unix_micros("window_end")
        return ends.where((end <= F.lit(until)) & (F.lit(True) if after is None else end > F.lit(after)))

    baselines = compute_baselines(ending(_duration(lookback), _duration(interval)), ["window_end"])
    found = detect(ending(_duration(interval)), baselines, ["window_end"], floor)
    return found.select(*(c for c in found.columns if c != "window_end"), "window_end")


class Detector:
    """``foreachBatch`` function of the detection: store the batch, then judge the windows that it closes."""

    def __init__(self, target: str, state: str, lookback: dt.timedelta, interval: dt.timedelta, delay: dt.timedelta,
                 metrics: Iterable[str] | None = None, floor=DEFAULT_STD_FLOOR):
        if lookback.total_seconds() % interval.total_seconds():
            raise ValueError("lookback must be a multiple of the interval")
        self.target = target
        self.points = f"{state}/points"
        self.progress = f"{state}/progress"
        self.lookback = lookback
        self.interval = interval
        self.delay = delay
        self.metrics = None if metrics is None else list(metrics)
        self.floor = floor

    def _previous(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
        """The latest time seen before this batch, and the end of the last closed window."""
        row = (read_or_empty(spark, self.progress, _PROGRESS).where(F.col(BATCH) < F.lit(batch_id))
               .orderBy(F.col(BATCH).desc()).first())
        return (row["latest"], row["closed"]) if row else (None, None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        micros = dt.timedelta(microseconds=1)
        store_arrivals(detection_input(batch, metrics=self.metrics), self.points, batch_id)
        latest, closed = self._previous(spark, batch_id)
        # Every row moves the clock, also those outside the metric set or without a usable value.
        arrived = batch.agg(F.max(F.unix_micros("time"))).first()[0]
        latest = max((t for t in (latest, arrived) if t is not None), default=None)
        if latest is None:
            return
        passed = latest - self.delay // micros
        until = passed - passed % (self.interval // micros)
        if closed is None or until > closed:
            since = None if closed is None else closed - self.lookback // micros
            points = read_arrivals(spark, self.points, _TALL, batch_id, since, until)
            write_batch(window_anomalies(points, self.lookback, self.interval, closed, until, self.floor), self.target, batch_id)
            closed = until
        write_batch(spark.range(1).select(F.lit(latest).alias("latest"), F.lit(closed).alias("closed")), self.progress, batch_id)


def start_detection(points: DataFrame, target: str, checkpoint: str, lookback: dt.timedelta,
                    interval: dt.timedelta, delay: dt.timedelta, metrics: Iterable[str] | None = None,
                    floor=DEFAULT_STD_FLOOR, trigger_once: bool = True):
    """Run windowed detection into a parquet table at ``target``; ``checkpoint`` holds all that a restart needs."""
    detector = Detector(target, f"{checkpoint}/detection", lookback, interval, delay, metrics, floor)
    return run(points.writeStream.foreachBatch(detector).option("checkpointLocation", f"{checkpoint}/stream"), trigger_once)
