"""The point archive and the daily catch-up on readings built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vigil import schema
from vigil.operators.baseline import compute_baselines
from vigil.plans.detect import detect_anomalies
from vigil.sources.archive import PointArchive, store_raw

NOW = dt.datetime(2025, 3, 20, 10, 30, tzinfo=dt.timezone.utc)
WEEK = dt.timedelta(days=7)


def readings(spark, seed, days=12, count=600):
    draw = random.Random(seed)
    value = lambda: draw.choice([round(draw.gauss(50, 9), 2), 41.5, 0.1, 1 / 3, 1e9, None, float("nan")])
    rows = [(NOW - dt.timedelta(minutes=draw.randrange(days * 1440)), draw.choice(["latency_ms", "cpu_utilization", "other"]),
             draw.choice(["r1", "r1", "r2", None]), "", value(), "%", NOW) for _ in range(count)]
    return spark.createDataFrame(rows + rows[:20], schema.POINTS)


def plain(rows, digits=6):
    return sorted(str(tuple(round(v, digits) if isinstance(v, float) else v for v in row)) for row in rows.collect())


def stored(archive):
    return plain(archive.spark.read.schema(schema.STORED_POINTS).parquet(archive.store).select(schema.POINTS.fieldNames()))


def make(spark, folder, points):
    store_raw(points, f"{folder}/store")
    return PointArchive(spark, f"{folder}/store", f"{folder}/archive")


def test_hours_give_the_baselines_and_the_store_keeps_a_week(spark, scratch):
    points = readings(spark, 1)
    archive = make(spark, scratch, points)
    archive.archive(NOW)
    old = points.where(F.col("time") < F.lit(NOW - WEEK))
    usable = old.where("value IS NOT NULL AND NOT isnan(value)")
    assert plain(archive.baselines()) == plain(compute_baselines(usable))
    assert archive.hours().agg(F.sum("n")).first()[0] == usable.where("device IS NOT NULL").count()
    assert stored(archive) == plain(points.where(F.col("time") >= F.lit(NOW - WEEK)))
    before = plain(archive.hours())
    archive.archive(NOW)
    assert plain(archive.hours()) == before


def test_several_runs_with_late_points_equal_one(spark, scratch):
    first, late = readings(spark, 2), readings(spark, 3, count=80)
    archive = make(spark, f"{scratch}/several", first)
    archive.archive(NOW - dt.timedelta(days=2, minutes=20))
    store_raw(late, archive.store)
    archive.archive(NOW - dt.timedelta(days=1))
    archive.archive(NOW)
    once = make(spark, f"{scratch}/once", first.union(late))
    once.archive(NOW)
    assert plain(archive.hours()) == plain(once.hours())
    assert stored(archive) == stored(once)


@pytest.mark.parametrize("days_removed", [0, 2])
def test_a_run_cut_off_before_it_removed_everything_is_finished_by_the_next(spark, scratch, monkeypatch, days_removed):
    points, late = readings(spark, 4), readings(spark, 5, count=50)

    class CutOff(PointArchive):
        def remove(self, run):
            counted = self.spark.read.parquet(f"{self.counted}/batch={run}")
            days = sorted(r[0] for r in counted.select("date").distinct().collect())
            if days_removed:
                real = f"{self.counted}/batch={run}"
                some = PointArchive(self.spark, self.store, f"{scratch}/part")
                self.spark.read.parquet(real).where(F.col("date").isin(days[:days_removed])).write.parquet(f"{some.counted}/batch=0")
                some.remove(0)
            raise RuntimeError("cut off")

    make(spark, scratch, points)
    with pytest.raises(RuntimeError, match="cut off"):
        CutOff(spark, f"{scratch}/store", f"{scratch}/archive").archive(NOW)
    store_raw(late, f"{scratch}/store")
    archive = PointArchive(spark, f"{scratch}/store", f"{scratch}/archive")
    archive.archive(NOW)
    once = make(spark, f"{scratch}/once", points.union(late))
    once.archive(NOW)
    assert plain(archive.hours()) == plain(once.hours())
    assert stored(archive) == stored(once)
