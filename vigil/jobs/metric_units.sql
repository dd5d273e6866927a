-- Unit of every distinct metric name.
SELECT metric,
       CASE WHEN metric IN ('if_octets_in', 'if_octets_out', 'connections_active') THEN 'count'
            WHEN metric IN ('cpu_utilization', 'packet_loss') THEN '%'
            WHEN metric = 'latency_ms' THEN 'ms' ELSE 'unknown' END AS unit
FROM (SELECT DISTINCT metric FROM points WHERE metric IS NOT NULL)
