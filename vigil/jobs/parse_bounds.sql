-- Parsed bound texts of every request.
WITH parsed AS (
    SELECT request_id, start_text, end_text,
        CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(start_text, '%Y-%m-%d %H:%M:%S') END AS s,
        CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(end_text, '%Y-%m-%d %H:%M:%S') END AS e
    FROM detect_requests
)
SELECT request_id, s AS start, e AS "end",
       NOT ((start_text IS NOT NULL AND s IS NULL) OR (end_text IS NOT NULL AND e IS NULL)) AS ok
FROM parsed
