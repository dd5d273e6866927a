"""The archive of the point store: raw points for a while, hourly statistics for good.

An archiving run turns the expired points of the store into moments per series and hour (count, mean, sum of
squared deviations, extremes), which can be merged: later runs add to an hour that is there already, and
hours add up to the baselines of any longer time.

Statistics are written first and points removed afterwards, and a run may be cut off anywhere.  Between
the two it notes which files of the store it has counted.  From then on the expired rows of those files count as
archived: the next run removes what is left of them and never counts them again.  Points
that arrive meanwhile lie in files of their own and wait for the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import schema
from vigil.functions.numeric import exact_sum, is_finite
from vigil.functions.timefmt import to_micros
from vigil.operators.ingest import utc_date
from vigil.operators.sizing import fits_broadcast, materialize
from vigil.sinks.batches import BATCH, last_batch

KEPT_FOR = dt.timedelta(days=7)
HOUR = 3_600_000_000
SERIES_HOUR = ("metric", "device", "hour")


def store_raw(points: DataFrame, store: str) -> None:
    """Append ``points`` as they are to the store, partitioned by UTC date."""
    points.select(*schema.POINTS.fieldNames(), utc_date(F.col("time")).alias("date")).write.mode("append").partitionBy("date").parquet(store)


def hourly_moments(points: DataFrame) -> DataFrame:
    """``metric, device, hour, n, total, mean, squares, least, greatest`` of the finite values of known devices.

    ``total`` is the exact sum, or null if a value can't be added exactly; ``squares`` adds up the squared deviations.
    """
    hour = F.timestamp_micros(F.unix_micros("time") - F.pmod(F.unix_micros("time"), F.lit(HOUR)))
    usable = points.where(F.col("device").isNotNull() & is_finite(F.col("value")))
    return usable.groupBy("metric", "device", hour.alias("hour")).agg(
        F.count("value").alias("n"), exact_sum(F.col("value")).alias("total"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"), F.min("value").alias("least"), F.max("value").alias("greatest"))


def merge_moments(moments: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Moments of larger groups: ``keys, n, mean, std, least, greatest``.

    Deviations are taken from the merged mean, so nothing is lost to large values.  A group
    gathers one small struct per hour or run that it is made of.
    """
    part = F.struct("n", "mean", "squares")
    merged = moments.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.when(F.count("total") == F.count(F.lit(1)), F.sum("total")).alias("total"),
        F.collect_list(part).alias("parts"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    add = lambda of: F.aggregate("parts", F.lit(0.0), lambda total, p: total + of(p))
    mean = F.coalesce(F.col("total").cast("double"), add(lambda p: p["n"] * p["mean"])) / F.col("n")
    merged = merged.withColumn("mean", mean)
    squares = add(lambda p: p["squares"] + p["n"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean")))
    # All values equal: rounding of the mean must not turn into a deviation.
    spread = F.when(F.col("least") == F.col("greatest"), F.lit(0.0)).otherwise(F.sqrt(squares / (F.col("n") - 1)))
    return merged.select(*keys, "n", "mean", F.when(F.col("n") > 1, spread).alias("std"), "least", "greatest")


class PointArchive:
    """Archives the points of ``store`` into ``folder``."""

    def __init__(self, spark: SparkSession, store: str, folder: str):
        self.spark, self.store = spark, store
        self.moments, self.counted = f"{folder}/moments", f"{folder}/counted"

    def _rows(self, dates: Column | None = None) -> DataFrame:
        """Rows of the store with the name of their ``file``."""
        rows = self.spark.read.schema(schema.STORED_POINTS).parquet(self.store)
        rows = rows if dates is None else rows.where(dates)
        return rows.select("*", F.col("_metadata.file_name").alias("file"))

    def archive(self, now, kept_for: dt.timedelta = KEPT_FOR) -> None:
        """Archive and remove all points older than ``kept_for`` at the time ``now``.

        Finishes an earlier run first if that was cut off.  A repeated run changes nothing.
        """
        run = last_batch(self.spark, self.counted)
        if run is not None:
            self.remove(run)
        cut = to_micros(now) - kept_for // dt.timedelta(microseconds=1)
        time = F.timestamp_micros(F.lit(cut))
        expired = self._rows(F.col("date") <= utc_date(time)).where(F.col("time") < time)
        files = materialize(expired.select("file", "date", F.lit(cut).alias("cut")).distinct())
        if files.isEmpty():
            return
        run = 0 if run is None else run + 1
        # Both read the same listing of the store, so exactly the noted files are counted.
        hourly_moments(expired).write.mode("overwrite").parquet(f"{self.moments}/{BATCH}={run}")
        files.write.mode("overwrite").parquet(f"{self.counted}/{BATCH}={run}")
        self.remove(run)

    def remove(self, run: int) -> None:
        """Take the points that ``run`` has counted out of the store.

        Only days that still hold a counted file are rewritten, so a repeated removal changes nothing.
        """
        counted = self.spark.read.parquet(f"{self.counted}/{BATCH}={run}")
        # One task gives its files the same name on every day.
        files = F.broadcast(counted) if fits_broadcast(counted) else counted
        days = [row["date"] for row in counted.select("date").distinct().collect()]
        marked = self._rows(F.col("date").isin(days)).join(files, ["date", "file"], "left")
        open_days = [row["date"] for row in marked.where("cut IS NOT NULL").select("date").distinct().collect()]
        if not open_days:
            return
        left = materialize(marked.where(F.col("date").isin(open_days) & (F.col("cut").isNull() | (F.unix_micros("time") >= F.col("cut"))))
                           .select(schema.STORED_POINTS.fieldNames()))
        filled = {row["date"] for row in left.select("date").distinct().collect()}
        left.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.store)
        # A day without rows is no partition of what was written, so it is emptied by itself.
        for day in sorted(set(open_days) - filled):
            self.spark.createDataFrame([], schema.POINTS).write.mode("overwrite").parquet(f"{self.store}/date={day}")

    def _committed(self) -> DataFrame:
        run = last_batch(self.spark, self.counted)
        struct = T.StructType([T.StructField("metric", T.StringType()), T.StructField("device", T.StringType()), T.StructField("hour", T.TimestampType()),
                               T.StructField("n", T.LongType()), T.StructField("total", T.DecimalType(38, 10)),
                               *(T.StructField(c, T.DoubleType()) for c in ("mean", "squares", "least", "greatest")), T.StructField(BATCH, T.LongType())])
        if run is None:
            return self.spark.createDataFrame([], struct)
        return self.spark.read.schema(struct).parquet(self.moments).where(F.col(BATCH) <= run)

    def hours(self) -> DataFrame:
        """``metric, device, hour, n, mean, std, least, greatest`` of everything archived so far."""
        return merge_moments(self._committed(), SERIES_HOUR)

    def baselines(self, start=None, end=None) -> DataFrame:
        """``metric, device, n, mean, std`` over the archived hours that begin in [start, end), to judge other points against."""
        moments = self._committed()
        for bound, keep in ((start, lambda t: F.col("hour") >= t), (end, lambda t: F.col("hour") < t)):
            if bound is not None:
                moments = moments.where(keep(F.timestamp_micros(F.lit(to_micros(bound)))))
        return merge_moments(moments, ("metric", "device")).select("metric", "device", "n", "mean", "std")
