"""Declared schemas of every table and record the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

POINTS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

STORED_POINTS = T.StructType(POINTS.fields + [T.StructField("date", T.DateType())])

FIELD_RECORDS = T.StructType([
    T.StructField("_time", T.TimestampType()),
    T.StructField("_measurement", T.StringType()),
    T.StructField("_field", T.StringType()),
    T.StructField("_value", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("ip", T.StringType()),
])

DEVICES = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
])

ALERT_QUEUE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("queue", T.StringType()),
    T.StructField("payload", T.StringType()),
])

ALERT_REPLIES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

DETECT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("start_text", T.StringType()),
    T.StructField("end_text", T.StringType()),
    T.StructField("metrics_text", T.StringType()),
    T.StructField("std_floor", T.DoubleType()),
])

CONTEXT = T.StructType([T.StructField("hour", T.IntegerType())])

# The eleven-field anomaly record, in record order.
ANOMALY = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("unit", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("baseline_mean", T.DoubleType()),
    T.StructField("baseline_std", T.DoubleType()),
    T.StructField("zscore", T.DoubleType()),
    T.StructField("context", CONTEXT),
])

# Flat anomaly columns: the record with context.hour as a top-level column.
ANOMALY_COLUMNS = (
    "metric", "device", "time", "unit", "severity", "reason",
    "value", "baseline_mean", "baseline_std", "zscore", "hour",
)

FLAT_ANOMALY = T.StructType(ANOMALY.fields[:-1] + CONTEXT.fields)

REPORT = T.StructType([
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("anomalies", T.ArrayType(ANOMALY)),
])
