-- Rows a bulk load of the point table stores.
SELECT time AT TIME ZONE 'UTC' AS time, metric, device, ip,
    CASE WHEN metric IN ('cpu_utilization', 'packet_loss') THEN least(greatest(value, 0.0), 100.0)
         WHEN metric IN ('if_octets_in', 'if_octets_out', 'latency_ms', 'connections_active') THEN greatest(value, 0.0)
         ELSE value END AS value,
    CASE WHEN metric IN ('if_octets_in', 'if_octets_out', 'connections_active') THEN 'count'
         WHEN metric IN ('cpu_utilization', 'packet_loss') THEN '%'
         WHEN metric = 'latency_ms' THEN 'ms' ELSE 'unknown' END AS unit,
    received_at AT TIME ZONE 'UTC' AS received_at,
    CAST(time AT TIME ZONE 'UTC' AS DATE) AS date
FROM points
WHERE metric IS NOT NULL AND isfinite(value)
