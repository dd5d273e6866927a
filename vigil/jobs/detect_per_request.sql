-- Anomalies of every stored request, each judged against baselines of its own window.
WITH parsed AS (
    SELECT request_id, start_text, end_text, requested_at AT TIME ZONE 'UTC' AS now, metrics_text,
        coalesce(std_floor, 1e-6) AS floor,
        CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(start_text, '%Y-%m-%d %H:%M:%S') END AS s,
        CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(end_text, '%Y-%m-%d %H:%M:%S') END AS e
    FROM detect_requests
),
plan AS (
    SELECT request_id, floor,
        coalesce(s, coalesce(e, now) - INTERVAL 24 HOUR) AS lo, coalesce(e, now) AS hi,
        CASE WHEN metrics_text IS NULL OR metrics_text = ''
             THEN ['connections_active', 'cpu_utilization', 'if_octets_in', 'if_octets_out', 'latency_ms', 'packet_loss']
             ELSE list_distinct(list_filter(
                  list_transform(string_split(metrics_text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                  lambda x: x <> ''))
        END AS metrics
    FROM parsed
    WHERE NOT ((start_text IS NOT NULL AND s IS NULL) OR (end_text IS NOT NULL AND e IS NULL))
),
pts AS (
    SELECT q.request_id, q.floor, p.time AT TIME ZONE 'UTC' AS time, p.metric, p.device, p.value
    FROM points p JOIN plan q
      ON (p.time AT TIME ZONE 'UTC') >= q.lo AND (p.time AT TIME ZONE 'UTC') < q.hi
     AND list_contains(q.metrics, p.metric)
    WHERE isfinite(p.value)
),
stats AS (
    SELECT request_id, metric, device, CAST(sum(CAST(value AS DECIMAL(38,10))) / count(value) AS DOUBLE) AS mean, stddev_samp(value) AS std
    FROM pts WHERE device IS NOT NULL GROUP BY request_id, metric, device
),
scored AS (
    SELECT p.request_id, p.time, p.metric, p.device, p.value, s.mean,
           CASE WHEN s.std > 0 THEN greatest(s.std, p.floor) END AS s
    FROM pts p LEFT JOIN stats s ON p.request_id = s.request_id AND p.metric = s.metric AND p.device = s.device
),
judged AS (
    SELECT *, (value - mean) / s AS z, CAST(printf('%.2f', value) AS DOUBLE) + 0.0 AS v,
           CAST(hour(time) AS INTEGER) AS hour
    FROM scored
),
fired AS (
    SELECT *,
        coalesce(z >= 4, false) AS r1, coalesce(z >= 3 AND z < 4, false) AS r2, coalesce(z <= -3, false) AS r3,
        metric = 'cpu_utilization' AND v >= 90 AS r4, metric = 'packet_loss' AND v >= 2 AS r5,
        metric = 'latency_ms' AND v >= 150 AS r6, starts_with(metric, 'if_octets_') AND v >= 50000000 AS r7,
        metric = 'connections_active' AND v >= 5000 AS r8,
        coalesce(hour IN (23, 0, 1, 2, 3, 4, 5) AND metric IN ('if_octets_in', 'if_octets_out')
                 AND s IS NOT NULL AND v > mean + 2 * s, false) AS r9,
        coalesce(hour IN (23, 0, 1, 2, 3, 4, 5) AND metric = 'cpu_utilization'
                 AND s IS NOT NULL AND v > mean + 2 * s, false) AS r10
    FROM judged
)
SELECT request_id, metric, device, time,
    CASE WHEN metric IN ('if_octets_in', 'if_octets_out', 'connections_active') THEN 'count'
         WHEN metric IN ('cpu_utilization', 'packet_loss') THEN '%'
         WHEN metric = 'latency_ms' THEN 'ms' ELSE 'unknown' END AS unit,
    CASE WHEN r1 OR r4 OR r5 THEN 'critical' WHEN r2 OR r3 OR r6 OR r7 OR r8 THEN 'major' ELSE 'minor' END AS severity,
    concat_ws('; ',
        CASE WHEN r1 THEN 'z>=4 spike vs mean ' || printf('%.2f', mean) END, CASE WHEN r2 THEN 'z>=3 spike' END,
        CASE WHEN r3 THEN 'z<=-3 drop' END, CASE WHEN r4 THEN 'CPU >=90%' END, CASE WHEN r5 THEN 'loss >=2%' END,
        CASE WHEN r6 THEN 'latency >=150ms' END, CASE WHEN r7 THEN 'bandwidth very high' END,
        CASE WHEN r8 THEN 'connections surge' END, CASE WHEN r9 THEN 'night traffic spike' END,
        CASE WHEN r10 THEN 'night CPU spike' END) AS reason,
    v AS value,
    coalesce(CAST(printf('%.2f', mean) AS DOUBLE) + 0.0, 0.0) AS baseline_mean,
    coalesce(CAST(printf('%.2f', s) AS DOUBLE) + 0.0, 0.0) AS baseline_std,
    coalesce(CAST(printf('%.2f', z) AS DOUBLE) + 0.0, 0.0) AS zscore,
    hour
FROM fired
WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9 OR r10
