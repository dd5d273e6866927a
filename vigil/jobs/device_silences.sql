-- Neighbouring reports of a device more than an hour apart; a device still silent at the clock has no end.
WITH reports AS (
    SELECT DISTINCT device, time AT TIME ZONE 'UTC' AS time FROM points
    WHERE device IS NOT NULL AND (time AT TIME ZONE 'UTC') < TIMESTAMP '2025-03-31 00:00:00'
),
pairs AS (SELECT device, time, lead(time) OVER (PARTITION BY device ORDER BY time) AS next FROM reports)
SELECT device, time AS start, next AS "end" FROM pairs
WHERE coalesce(next, TIMESTAMP '2025-03-31 00:00:00') - time > INTERVAL 1 HOUR
