-- Two-decimal value of every finite point value and its text.
SELECT time AT TIME ZONE 'UTC' AS time, metric, device, value,
       CAST(printf('%.2f', value) AS DOUBLE) + 0.0 AS v,
       printf('%.2f', CAST(printf('%.2f', value) AS DOUBLE) + 0.0) AS text
FROM points WHERE isfinite(value)
