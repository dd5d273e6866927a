"""Watch-mode replay jobs over the whole point table.

The tick grid covers the whole table: the first tick is one interval after the
first UTC midnight of the data, the last is the midnight after its last point,
so every point lies in some tick's window.  Sliding jobs use the watch defaults
(60 s interval, 60 min lookback); the tumbling job uses 60 min windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.jobs.detection import day_span, points_table
from vigil.operators.report import anomaly_json
from vigil.operators.sizing import materialize
from vigil.plans import replay
from vigil.session import job_dir
from vigil.sinks.batches import append_log, append_ticks, read_log, read_or_empty


def _grid(points: DataFrame, interval):
    start, end = day_span(points)
    return start + interval, end


def sliding_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies of every tick's trailing window."""
    points = points_table(spark, tables_dir)
    first, last = _grid(points, replay.DEFAULT_INTERVAL)
    return replay.sliding_detect(points, first, last)


def tumbling_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies of consecutive one-hour windows, each with its own baselines."""
    points = points_table(spark, tables_dir)
    first, last = _grid(points, replay.DEFAULT_LOOKBACK)
    return replay.tumbling_detect(points, first, last, replay.DEFAULT_LOOKBACK)


def _replay(spark: SparkSession, tables_dir: str):
    points = points_table(spark, tables_dir)
    first, last = _grid(points, replay.DEFAULT_INTERVAL)
    found = materialize(replay.sliding_detect(points, first, last))
    trace = replay.cursor_trace(found, replay.tick_grid(spark, first, last))
    return found, materialize(trace)


def new_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies passed on by the watch cursor, tagged with their tick."""
    found, trace = _replay(spark, tables_dir)
    return replay.new_only(found, trace)


def anomaly_count_per_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick: anomalies found, anomalies passed on, and the cursor afterwards."""
    found, trace = _replay(spark, tables_dir)
    return replay.count_per_tick(trace, replay.new_only(found, trace))


def jsonl_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """New anomalies appended as JSON lines to the log at ``target``; returns the log's (tick, line)."""
    found, trace = _replay(spark, tables_dir)
    target = target or job_dir(spark, "anomaly-log", tables_dir)
    append_log(replay.new_only(found, trace).select("tick", anomaly_json().alias("line")), target)
    return read_log(spark, target)


def alert_outbox(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """New anomalies published to the alert outbox at ``target``; returns the outbox."""
    found, trace = _replay(spark, tables_dir)
    rows = replay.new_only(found, trace).select("tick", "metric", "device", "time",
                                                anomaly_json().alias("payload"))
    target = target or job_dir(spark, "alert-outbox", tables_dir)
    append_ticks(rows, target)
    return read_or_empty(spark, target, rows.schema)
