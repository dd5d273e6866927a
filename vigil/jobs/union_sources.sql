-- Point store and field-record export as one tall frame.
SELECT 'points' AS source, time AT TIME ZONE 'UTC' AS time, metric, device, value
FROM points
WHERE metric IN ('if_octets_in', 'if_octets_out', 'cpu_utilization', 'packet_loss', 'latency_ms', 'connections_active')
UNION ALL
SELECT 'field_records', _time AT TIME ZONE 'UTC', _measurement, device, CAST(trim(_value) AS DOUBLE)
FROM field_records
WHERE _field = 'value'
  AND _measurement IN ('if_octets_in', 'if_octets_out', 'cpu_utilization', 'packet_loss', 'latency_ms', 'connections_active')
  AND regexp_full_match(trim(_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(trim(_value) AS DOUBLE))
