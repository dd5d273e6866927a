"""Live ingest: arriving points appended to the date-partitioned store, bad rows quarantined.

Two queries read the same landing stream: one writes cleaned rows to the store,
one writes bad rows to quarantine.  Both use the file sink, whose commit log makes
every micro-batch land exactly once, also across restarts and task retries.
Values are stored as they arrive (clamped, not rounded); late points are stored
like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vigil.operators.ingest import bad_points, clean_points
from vigil.streaming.sources import run


@dataclass
class IngestTargets:
    store: str
    quarantine: str
    checkpoints: str


def start_ingest(points: DataFrame, targets: IngestTargets, trigger_once: bool = True):
    """Run the store and quarantine queries over the ``points`` stream."""
    store = (clean_points(points).writeStream.format("parquet").partitionBy("date")
             .option("checkpointLocation", f"{targets.checkpoints}/store").option("path", targets.store)
             .outputMode("append"))
    quarantine = (bad_points(points).writeStream.format("parquet")
                  .option("checkpointLocation", f"{targets.checkpoints}/quarantine")
                  .option("path", targets.quarantine).outputMode("append"))
    return run(store, trigger_once), run(quarantine, trigger_once)
