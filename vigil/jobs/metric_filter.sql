-- Points of the six default metrics, matched by exact name.
SELECT time AT TIME ZONE 'UTC' AS time, metric, device, value
FROM points
WHERE metric IN ('if_octets_in', 'if_octets_out', 'cpu_utilization', 'packet_loss', 'latency_ms', 'connections_active')
