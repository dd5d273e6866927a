-- Detection input over the whole day span of points, with default metrics.
span AS (
    SELECT date_trunc('day', min(time AT TIME ZONE 'UTC')) AS lo,
           date_trunc('day', max(time AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS hi
    FROM points
),
pts AS (
    SELECT p.time AT TIME ZONE 'UTC' AS time, p.metric, p.device, p.value
    FROM points p, span
    WHERE (p.time AT TIME ZONE 'UTC') >= span.lo AND (p.time AT TIME ZONE 'UTC') < span.hi
      AND p.metric IN ('if_octets_in', 'if_octets_out', 'cpu_utilization', 'packet_loss', 'latency_ms', 'connections_active')
      AND isfinite(p.value)
)
