-- Points whose value is present and finite.
SELECT time AT TIME ZONE 'UTC' AS time, metric, device, ip, value, unit, received_at AT TIME ZONE 'UTC' AS received_at
FROM points WHERE isfinite(value)
