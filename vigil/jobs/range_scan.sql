-- Stored points of the whole day span, columns unchanged.
WITH {detection_input}
SELECT p.time AT TIME ZONE 'UTC' AS time, p.metric, p.device, p.ip, p.value, p.unit,
       p.received_at AT TIME ZONE 'UTC' AS received_at
FROM points p, span
WHERE (p.time AT TIME ZONE 'UTC') >= span.lo AND (p.time AT TIME ZONE 'UTC') < span.hi
