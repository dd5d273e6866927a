-- Each reading with each fault of its metric, judged against its series with that one row changed.
WITH {points_input},
numbered AS (SELECT *, row_number() OVER () AS id FROM pts),
faulty AS (
    SELECT *, 'spike' AS fault,
        CASE metric WHEN 'latency_ms' THEN 2 * value WHEN 'cpu_utilization' THEN value + 30 WHEN 'packet_loss' THEN 5.0 ELSE 3 * value END AS changed
    FROM numbered
    UNION ALL
    SELECT *, 'drop',
        CASE metric WHEN 'latency_ms' THEN 0.7::DOUBLE * value WHEN 'cpu_utilization' THEN 0.5::DOUBLE * value ELSE 0.2::DOUBLE * value END
    FROM numbered WHERE metric <> 'packet_loss'
),
trials AS (
    SELECT * REPLACE (CASE WHEN metric IN ('cpu_utilization', 'packet_loss') THEN least(greatest(changed, 0.0), 100.0)
                           ELSE greatest(changed, 0.0) END AS changed)
    FROM faulty
),
stats AS (
    SELECT t.id, t.fault, avg(CASE WHEN p.id = t.id THEN t.changed ELSE p.value END) AS mean,
           CASE WHEN min(CASE WHEN p.id = t.id THEN t.changed ELSE p.value END) < max(CASE WHEN p.id = t.id THEN t.changed ELSE p.value END)
                THEN greatest(stddev_samp(CASE WHEN p.id = t.id THEN t.changed ELSE p.value END), 1e-6) END AS s
    FROM trials t JOIN numbered p ON p.metric = t.metric AND p.device = t.device GROUP BY t.id, t.fault
),
judged AS (
    SELECT t.metric, t.fault, (t.changed - s.mean) / s.s AS z, CAST(printf('%.2f', t.changed) AS DOUBLE) AS v, s.mean + 2 * s.s AS high,
           hour(t.time) IN (23, 0, 1, 2, 3, 4, 5) AS night
    FROM trials t LEFT JOIN stats s ON s.id = t.id AND s.fault = t.fault
)
SELECT metric, fault, count(*) AS trials, count(*) FILTER (WHERE coalesce(abs(z) >= 3, false)
       OR (metric = 'cpu_utilization' AND v >= 90) OR (metric = 'packet_loss' AND v >= 2) OR (metric = 'latency_ms' AND v >= 150)
       OR (metric LIKE 'if_octets%' AND v >= 50000000) OR (metric = 'connections_active' AND v >= 5000)
       OR coalesce(night AND metric IN ('if_octets_in', 'if_octets_out', 'cpu_utilization') AND v > high, false)) AS found
FROM judged GROUP BY metric, fault
