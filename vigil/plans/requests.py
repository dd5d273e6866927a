"""Detection for many stored requests at once, each with its own window, metrics and floor.

All requests run in one plan.  Each request is expanded into (request, metric, UTC
day) rows; points meet them through an equi-join on (metric, day) followed by the
exact window test, so a point is paired only with the requests whose window can
hold it.  The expanded request table is small and is broadcast after its size is
measured.  Baselines are grouped by request as well, so requests never mix.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.timefmt import from_micros
from vigil.operators.baseline import compute_baselines
from vigil.operators.sizing import sized_join
from vigil.plans.detect import detect
from vigil.sources.points import detection_input
from vigil.sources.requests import rejected_requests, request_plan

log = logging.getLogger(__name__)



def _day() -> Column:
    return F.make_dt_interval(days=F.lit(1))


def _micro() -> Column:
    return F.make_dt_interval(secs=F.lit(0.000001))


def request_days(plan: DataFrame) -> DataFrame:
    """(request_id, metric, day, start, end, floor) for every request that selects something."""
    usable = plan.where((F.col("end") > F.col("start")) & (F.size("metrics") > 0))
    days = F.sequence(F.date_trunc("day", F.col("start")), F.date_trunc("day", F.col("end") - _micro()), _day())
    return usable.select("request_id", "start", "end", "floor",
                         F.explode("metrics").alias("metric"), F.explode(days).alias("day"))


def detect_per_request(points: DataFrame, requests: DataFrame, broadcast="auto") -> tuple[DataFrame, DataFrame]:
    """(anomalies tagged with request_id, rejected requests) for a table of requests."""
    plan = request_plan(requests)
    expanded = request_days(plan)
    bounds = expanded.agg(F.unix_micros(F.min("start")).alias("lo"), F.unix_micros(F.max("end")).alias("hi"),
                          F.collect_set("metric").alias("metrics")).first()
    if bounds is None or bounds["lo"] is None:
        tall = detection_input(points, None, None, []).withColumn("request_id", F.lit(None).cast("long"))
    else:
        # Prune the scan to the union of all requests before pairing points with requests.
        scan = detection_input(points, from_micros(bounds["lo"]), from_micros(bounds["hi"]), bounds["metrics"])
        scan = scan.withColumn("day", F.date_trunc("day", F.col("time")))
        paired = sized_join(scan, expanded, ["metric", "day"], "inner", broadcast=broadcast)
        tall = (paired.where((F.col("time") >= F.col("start")) & (F.col("time") < F.col("end")))
                .select("request_id", "time", "metric", "device", "value"))
    floors = plan.select("request_id", "floor")
    stats = sized_join(compute_baselines(tall, scope=["request_id"]), floors, ["request_id"], "left",
                       broadcast=broadcast)
    anomalies = detect(tall, baselines=stats, scope=["request_id"], broadcast=broadcast)
    return anomalies, rejected_requests(requests)
