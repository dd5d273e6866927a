"""vigil: anomaly detection and alert routing for device telemetry on Apache Spark.

Metric points are read from tables or streams, every (metric, device) series gets a
statistical baseline, points are judged by z-score, fixed-limit and time-of-day rules,
and each finding becomes an anomaly record that feeds reports, logs and an alert outbox.
Everything is expressed as DataFrame transformations so one rule set serves batch
detection, historical replay and live Structured Streaming jobs.
"""

__version__ = "0.1.0"
