-- Resolved window of every request with parsable bounds.
WITH parsed AS (
    SELECT request_id, start_text, end_text, requested_at AT TIME ZONE 'UTC' AS now,
        CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(start_text, '%Y-%m-%d %H:%M:%S') END AS s,
        CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(end_text, '%Y-%m-%d %H:%M:%S') END AS e
    FROM detect_requests
)
SELECT request_id, coalesce(s, coalesce(e, now) - INTERVAL 24 HOUR) AS start, coalesce(e, now) AS "end"
FROM parsed
WHERE NOT ((start_text IS NOT NULL AND s IS NULL) OR (end_text IS NOT NULL AND e IS NULL))
