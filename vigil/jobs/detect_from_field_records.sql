-- Batch detection over the usable value records of the field-record export.
WITH tall AS (
    SELECT _time AT TIME ZONE 'UTC' AS time, _measurement AS metric, device,
           CAST(trim(_value) AS DOUBLE) AS value
    FROM field_records
    WHERE _field = 'value'
      AND regexp_full_match(trim(_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(CAST(trim(_value) AS DOUBLE))
),
span AS (
    SELECT date_trunc('day', min(time)) AS lo, date_trunc('day', max(time)) + INTERVAL 1 DAY AS hi FROM tall
),
pts AS (
    SELECT tall.* FROM tall, span
    WHERE tall.time >= span.lo AND tall.time < span.hi
      AND tall.metric IN ('if_octets_in', 'if_octets_out', 'cpu_utilization', 'packet_loss', 'latency_ms', 'connections_active')
),
stats_input AS (SELECT * FROM pts),
{detection_steps}
SELECT metric, device, time, unit, severity, reason, value, baseline_mean, baseline_std, zscore, hour
FROM anomalies
