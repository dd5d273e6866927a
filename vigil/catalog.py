"""Metric catalogue: the names, units, limits and ranges the detection rules rely on."""

from __future__ import annotations

# The six metrics detection reads when no metric list is given.
DEFAULT_METRICS = (
    "if_octets_in",
    "if_octets_out",
    "cpu_utilization",
    "packet_loss",
    "latency_ms",
    "connections_active",
)

# Unit label per metric name; every other name is reported as "unknown".
METRIC_UNITS = {
    "if_octets_in": "count",
    "if_octets_out": "count",
    "connections_active": "count",
    "cpu_utilization": "%",
    "packet_loss": "%",
    "latency_ms": "ms",
}
UNKNOWN_UNIT = "unknown"

# UTC hours that count as night for the time-of-day rules: 23:00 to 05:59.
NIGHT_HOURS = (23, 0, 1, 2, 3, 4, 5)

# Valid reading range per metric used when cleaning ingested points (low, high);
# None means unbounded on that side. Other metric names are left unchanged.
VALID_RANGES = {
    "cpu_utilization": (0.0, 100.0),
    "packet_loss": (0.0, 100.0),
    "if_octets_in": (0.0, None),
    "if_octets_out": (0.0, None),
    "latency_ms": (0.0, None),
    "connections_active": (0.0, None),
}

DEFAULT_STD_FLOOR = 1e-6

# Severity names in increasing order of rank.
SEVERITIES = ("minor", "major", "critical")
SEVERITY_RANK = {name: rank for rank, name in enumerate(SEVERITIES, start=1)}
