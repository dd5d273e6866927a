-- One row per (metric, device, ip, time) of the cleaned point table: latest received_at, then greatest value.
WITH good AS (
    SELECT time AT TIME ZONE 'UTC' AS time, metric, device, ip,
        CASE WHEN metric IN ('cpu_utilization', 'packet_loss') THEN least(greatest(value, 0.0), 100.0)
             WHEN metric IN ('if_octets_in', 'if_octets_out', 'latency_ms', 'connections_active') THEN greatest(value, 0.0)
             ELSE value END AS value,
        CASE WHEN metric IN ('if_octets_in', 'if_octets_out', 'connections_active') THEN 'count'
             WHEN metric IN ('cpu_utilization', 'packet_loss') THEN '%'
             WHEN metric = 'latency_ms' THEN 'ms' ELSE 'unknown' END AS unit,
        received_at AT TIME ZONE 'UTC' AS received_at
    FROM points
    WHERE metric IS NOT NULL AND isfinite(value)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric, device, ip, time ORDER BY received_at DESC, value DESC) AS rn
    FROM good
)
SELECT time, metric, device, ip, value, unit, received_at FROM ranked WHERE rn = 1
