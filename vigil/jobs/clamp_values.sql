-- Every point with its value clamped into its metric's valid range.
WITH c AS (
    SELECT time AT TIME ZONE 'UTC' AS time, metric, device, value AS raw,
        CASE WHEN NOT isfinite(value) OR value IS NULL THEN value
             WHEN metric IN ('cpu_utilization', 'packet_loss') THEN least(greatest(value, 0.0), 100.0)
             WHEN metric IN ('if_octets_in', 'if_octets_out', 'latency_ms', 'connections_active') THEN greatest(value, 0.0)
             ELSE value END AS value
    FROM points
)
SELECT time, metric, device, value, coalesce(value <> raw AND NOT isnan(raw), false) AS clamped FROM c
