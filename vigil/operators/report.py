"""Report operators: ordering, preview, counts, ISO times, log lines, JSON and the report row.

Anomalies are ordered by time, then metric, then device, nulls first, which is
Spark's ascending order.  The preview plans as a distributed top-k
(``TakeOrderedAndProject``); counts and the latest time are single-row
aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.numeric import fmt2
from vigil.functions.timefmt import iso_text
from vigil.operators.records import anomaly_struct
from vigil.schema import ANOMALY_COLUMNS

ORDER_KEYS = ("time", "metric", "device")
PREVIEW_ROWS = 20


def ordered(anomalies: DataFrame) -> DataFrame:
    """Anomalies sorted by time, metric and device, nulls first."""
    return anomalies.orderBy(*[F.col(c).asc_nulls_first() for c in ORDER_KEYS])


def preview(anomalies: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The earliest ``rows`` anomalies (not the worst)."""
    return ordered(anomalies).limit(rows)


def anomaly_count(anomalies: DataFrame) -> DataFrame:
    """One row: total and per-severity counts; zeros for no anomalies."""
    sev = F.col("severity")
    return anomalies.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(sev == F.lit("critical")).alias("critical"),
        F.count_if(sev == F.lit("major")).alias("major"),
        F.count_if(sev == F.lit("minor")).alias("minor"),
    )


def latest_time(anomalies: DataFrame) -> DataFrame:
    """One row: the greatest anomaly time, null when there are none."""
    return anomalies.agg(F.max("time").alias("latest"))


def with_iso(anomalies: DataFrame) -> DataFrame:
    return anomalies.select("time", "metric", "device", iso_text(F.col("time")).alias("iso"))


def _device_text(device: Column) -> Column:
    return F.coalesce(device, F.lit("None"))


def text_line(mode: str = "batch") -> Column:
    """One readable log line of a flat anomaly row, in the batch or the watch layout."""
    t = iso_text(F.col("time"))
    d = _device_text(F.col("device"))
    v = fmt2(F.col("value"))
    z = fmt2(F.col("zscore"))
    if mode == "batch":
        return F.concat_ws(" ", t, d, F.col("metric"), F.col("severity"),
                           F.concat(F.lit("value="), v), F.concat(F.lit("z="), z), F.lit("->"), F.col("reason"))
    if mode == "watch":
        return F.concat_ws(" ", F.lit("[A]"), t, d, F.col("metric"), F.col("severity"),
                           F.concat(F.lit("v="), v), F.concat(F.lit("z="), z), F.lit("|"), F.col("reason"))
    raise ValueError(f"unknown line layout {mode!r}; use 'batch' or 'watch'")


def anomaly_json() -> Column:
    """The anomaly record of a flat anomaly row as a JSON object in record order.

    ``time`` is ISO-8601 text with a +00:00 offset and null fields are written as
    JSON null, so every key is always present.
    """
    fields = []
    for name in ANOMALY_COLUMNS:
        if name == "hour":
            continue
        col = iso_text(F.col("time")) if name == "time" else F.col(name)
        fields.append(col.alias(name))
    context = F.struct(F.col("hour").cast("int").alias("hour")).alias("context")
    return F.to_json(F.struct(*fields, context), {"ignoreNullFields": "false"})


def report_row(anomalies: DataFrame, start, end, generated_at) -> DataFrame:
    """One row (start, end, generated_at, anomalies) with every anomaly record in report order.

    The array is built by one final aggregation task, so its size is bounded by the
    number of anomalies of the window; :func:`vigil.sinks.report.write_report`
    writes the same document without gathering it.
    """
    keyed = F.struct(*[F.col(c) for c in ORDER_KEYS], anomaly_struct().alias("anomaly"))
    items = F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["anomaly"])
    return anomalies.agg(items.alias("anomalies")).select(
        F.lit(start).cast(T.TimestampType()).alias("start"),
        F.lit(end).cast(T.TimestampType()).alias("end"),
        F.lit(generated_at).cast(T.TimestampType()).alias("generated_at"),
        "anomalies",
    )
