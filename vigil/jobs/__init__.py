"""Ready-to-run jobs over a folder of telemetry tables.

Each job takes a Spark session and the folder holding one parquet dataset per
table (``points.parquet``, ``field_records.parquet``, ...), reads what it needs and
returns the result DataFrame.  Window parameters default to the whole span of the
point table, rounded out to whole UTC days, so every job covers all rows.
"""
