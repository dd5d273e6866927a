"""The point store: a parquet table partitioned by UTC date, with a quarantine beside it.

Loads append (repeated rows stay repeated), replace the whole store, or merge with
time-series semantics (one value per series and timestamp, last write wins).
Each load reports how many rows it stored and quarantined through Spark
observations gathered while the files are written, so counting costs no extra scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigil import schema
from vigil.operators.ingest import bad_points, clean_points, latest_per_identity
from vigil.operators.sizing import materialize


@dataclass
class LoadCounts:
    stored: int
    quarantined: int


def _write(df: DataFrame, path: str, mode: str, partitioned: bool, name: str, dynamic: bool = False) -> int:
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partitioned:
        writer = writer.partitionBy("date")
        # Static overwrite replaces the whole table; dynamic only the partitions written.
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)
    return int(obs.get["rows"])


def load_points(batch: DataFrame, store: str, quarantine: str, replace: bool = False) -> LoadCounts:
    """Store the good rows of ``batch`` by date and quarantine the bad ones.

    ``replace`` empties the store first (every date partition, touched or not); the quarantine keeps
    the bad rows of earlier batches.
    """
    stored = _write(clean_points(batch), store, "overwrite" if replace else "append", True, "stored")
    quarantined = _write(bad_points(batch), quarantine, "append", False, "quarantined")
    return LoadCounts(stored, quarantined)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Stored points with their date partition column."""
    return spark.read.schema(schema.STORED_POINTS).parquet(store)


def _store_exists(spark: SparkSession, store: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def merge_points(batch: DataFrame, store: str, quarantine: str) -> LoadCounts:
    """Merge ``batch`` into the store: one row per (metric, device, ip, time), latest wins.

    Only the date partitions the batch touches are read and rewritten.  The merged
    partitions are first materialised in the checkpoint folder, so the rewrite does
    not read the files it replaces; rerunning the same batch leaves the store as it is.
    """
    spark = batch.sparkSession
    good = clean_points(batch)
    bad = bad_points(batch)
    if _store_exists(spark, quarantine):
        bad = materialize(bad.exceptAll(spark.read.schema(bad.schema).parquet(quarantine)))
    quarantined = _write(bad, quarantine, "append", False, "quarantined")
    if _store_exists(spark, store):
        touched = good.select("date").distinct()
        existing = read_store(spark, store).join(F.broadcast(touched), "date", "left_semi")
        rows = good.unionByName(existing.select(*good.columns))
    else:
        rows = good
    merged = materialize(latest_per_identity(rows))
    stored = _write(merged.select(*schema.STORED_POINTS.fieldNames()), store, "overwrite", True, "merged",
                    dynamic=True)
    return LoadCounts(stored, quarantined)
