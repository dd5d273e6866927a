-- UTC hour and night flag of every point.
SELECT time AT TIME ZONE 'UTC' AS time, metric, device,
       CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       hour(time AT TIME ZONE 'UTC') IN (23, 0, 1, 2, 3, 4, 5) AS night
FROM points
