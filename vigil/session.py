"""Session settings and shared-folder helpers used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; bounds, hours and ISO texts are all UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the JSON parser take objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without the setting gets a fresh folder of its own;
    a cluster session must name a shared folder, because executors may be lost
    and everything written here has to outlive them.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured is None:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running vigil jobs")
        configured = tempfile.mkdtemp(prefix="vigil-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/vigil-{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The lasting folder of a job over ``tables_dir``: every run of the session writes to the same one."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/vigil-{name}-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir).hex[:12]}"


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Model and sender plumbing runs in ``mapInPandas`` on executors; pickling the
    package's own code by value means executors need only PySpark and pandas, not
    an installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
