"""Batch detection: which points of a window are unusual against their own series or
break a fixed limit, how severe each finding is, and why.

The plan is one scan with the window, metric and finiteness filters pushed into
the parquet reader, a partial/final aggregate for the baselines, a join of the
baselines back to the points (broadcast when their measured size allows) and a
projection that evaluates every rule inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.catalog import DEFAULT_STD_FLOOR
from vigil.functions.timefmt import from_micros, to_micros
from vigil.operators.baseline import compute_baselines
from vigil.operators.records import anomaly_columns
from vigil.operators.rules import DEFAULT_RULES, Rule, anomalous, fire_rules
from vigil.operators.score import score_points
from vigil.sources.points import detection_input

DEFAULT_WINDOW = dt.timedelta(hours=24)


def detect(points: DataFrame, baselines: DataFrame | None = None, scope: Sequence[str] = (),
           floor=DEFAULT_STD_FLOOR, rules: Sequence[Rule] = DEFAULT_RULES, broadcast="auto") -> DataFrame:
    """Anomaly rows (scope..., flat anomaly columns) of an already filtered tall frame.

    ``points`` has (scope..., time, metric, device, value) with finite values.
    """
    scored = score_points(points, baselines, scope=scope, floor=floor, broadcast=broadcast)
    return anomaly_columns(anomalous(fire_rules(scored, rules)), keep=scope)


def detect_anomalies(points: DataFrame, start=None, end=None, metrics: Iterable[str] | None = None,
                     floor=DEFAULT_STD_FLOOR, rules: Sequence[Rule] = DEFAULT_RULES,
                     broadcast="auto", now: dt.datetime | None = None) -> DataFrame:
    """Anomalies among stored ``points`` with start <= time < end and metric in ``metrics``.

    With a clock ``now``, a missing end is that time and a missing start 24 hours before the end;
    without one, a missing bound leaves its side open.  Every (metric, device) series is judged against its own mean and sample
    deviation over the window; repeated rows each count.  An empty window gives
    an empty result with the full schema.
    """
    if now is not None:
        end = now if end is None else end
        start = from_micros(to_micros(end)) - DEFAULT_WINDOW if start is None else start
    tall = detection_input(points, start, end, metrics)
    return detect(tall, floor=floor, rules=rules, broadcast=broadcast)


def score_against_baselines(points: DataFrame, start, end, baseline_start, baseline_end,
                            metrics: Iterable[str] | None = None, floor=DEFAULT_STD_FLOOR,
                            broadcast="auto") -> DataFrame:
    """Judge [start, end) against baselines computed over [baseline_start, baseline_end)."""
    tall = detection_input(points, start, end, metrics)
    reference = compute_baselines(detection_input(points, baseline_start, baseline_end, metrics))
    return detect(tall, baselines=reference, floor=floor, broadcast=broadcast)


def run_detection(points: DataFrame, start, end, metrics: Iterable[str] | None = None,
                  floor=DEFAULT_STD_FLOOR, report_target: str | None = None, log=None) -> DataFrame:
    """Batch detection as a job: detect, write the report document, log count and preview.

    The anomalies are computed once and kept in the session's checkpoint folder, so
    the report, the log lines and the returned DataFrame all read the same rows.
    """
    from vigil.operators.report import preview, text_line
    from vigil.operators.sizing import materialize
    from vigil.sinks.report import write_report

    logger = log or logging.getLogger("vigil.detect")
    anomalies = materialize(detect_anomalies(points, start, end, metrics, floor))
    if report_target is not None:
        write_report(anomalies, report_target, start, end)
    logger.info("detection over [%s, %s): %d anomalies", start, end, anomalies.count())
    for row in preview(anomalies).select(text_line("batch").alias("line")).collect():
        logger.info("%s", row["line"])
    return anomalies
