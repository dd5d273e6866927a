-- Field-record readings shaped into stored points with rounded values.
SELECT _time AT TIME ZONE 'UTC' AS time, _measurement AS metric, device, ip,
       CAST(printf('%.2f', CAST(trim(_value) AS DOUBLE)) AS DOUBLE) + 0.0 AS value,
       CASE WHEN _measurement IN ('if_octets_in', 'if_octets_out', 'connections_active') THEN 'count'
            WHEN _measurement IN ('cpu_utilization', 'packet_loss') THEN '%'
            WHEN _measurement = 'latency_ms' THEN 'ms' ELSE 'unknown' END AS unit
FROM field_records
WHERE _field = 'value'
  AND regexp_full_match(trim(_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(trim(_value) AS DOUBLE))
