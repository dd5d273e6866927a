-- Statistics of every series and clock hour, over the points older than a week on 2025-03-31.
SELECT metric, device, date_trunc('hour', time AT TIME ZONE 'UTC') AS hour, count(value) AS n,
    CAST(sum(CAST(value AS DECIMAL(38,10))) / count(value) AS DOUBLE) AS mean, stddev_samp(value) AS std,
    min(value) AS least, max(value) AS greatest
FROM points
WHERE (time AT TIME ZONE 'UTC') < TIMESTAMP '2025-03-24 00:00:00' AND isfinite(value) AND device IS NOT NULL
GROUP BY ALL
