"""The batch report as one JSON document, written without gathering it in one task.

The document is ``{"start": .., "end": .., "generated_at": .., "anomalies": [..]}``.
Anomalies are sorted by a range-partitioned sort and written as text lines, one
file per partition; the header and footer lines sort before and after them, so
the part files read in name order are the document.  Identical anomaly records
(repeated points) are grouped first and written as one line holding all copies,
which also lets the one element without a leading comma be found exactly.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timefmt import to_micros
from vigil.operators.report import ORDER_KEYS, anomaly_json

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def iso_of(value) -> str:
    """ISO-8601 text (+00:00, microseconds only when non-zero) of a bound or time."""
    micros = to_micros(value)
    when = _EPOCH + dt.timedelta(microseconds=micros)
    text = when.strftime("%Y-%m-%dT%H:%M:%S")
    if micros % 1_000_000:
        text += when.strftime(".%f")
    return text + "+00:00"


def _header(start, end, generated_at) -> str:
    head = json.dumps({"start": iso_of(start), "end": iso_of(end), "generated_at": iso_of(generated_at)})
    return head[:-1] + ', "anomalies": ['


def document_lines(anomalies: DataFrame, start, end, generated_at) -> DataFrame:
    """(part, line) rows whose lines, in (part, ...) order, form the report document."""
    spark = anomalies.sparkSession
    keys = [F.col(c) for c in ORDER_KEYS]
    items = (anomalies.select(*keys, anomaly_json().alias("json"))
             .groupBy(*ORDER_KEYS, "json").agg(F.count(F.lit(1)).alias("copies")))
    first = items.orderBy(*[F.col(c).asc_nulls_first() for c in (*ORDER_KEYS, "json")]).limit(1)
    first = first.select(*[F.col(c).alias(f"first_{c}") for c in (*ORDER_KEYS, "json")],
                         F.lit(True).alias("is_first"))
    cond = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in (*ORDER_KEYS, "json")]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    # ``first`` has at most one row: broadcasting it is bounded by construction.
    marked = items.join(F.broadcast(first), on, "left")
    body = F.concat_ws(",", F.array_repeat(F.col("json"), F.col("copies").cast("int")))
    line = F.when(F.col("is_first"), body).otherwise(F.concat(F.lit(","), body))
    elements = marked.select(F.lit(1).alias("part"), *keys, F.col("json"), line.alias("line"))
    edge_schema = "part int, time timestamp, metric string, device string, json string, line string"
    edges = spark.createDataFrame([(0, None, None, None, None, _header(start, end, generated_at)),
                                   (2, None, None, None, None, "]}")], edge_schema)
    return elements.unionByName(edges)


def write_report(anomalies: DataFrame, target: str, start, end, generated_at=None) -> str:
    """Write the report document to ``target``, replacing any previous report there."""
    if generated_at is None:
        generated_at = dt.datetime.now(dt.timezone.utc)
    lines = document_lines(anomalies, start, end, generated_at)
    order = [F.col("part")] + [F.col(c).asc_nulls_first() for c in (*ORDER_KEYS, "json")]
    lines.orderBy(*order).select("line").write.mode("overwrite").text(target)
    return target


def read_report(spark: SparkSession, target: str) -> DataFrame:
    """One row (document) holding the written report, its part files joined in name order."""
    parts = (spark.read.text(target, wholetext=True)
             .select(F.input_file_name().alias("file"), F.col("value")))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("file", "value"))),
                                      lambda x: x["value"]), "")
    return parts.agg(joined.alias("document"))
