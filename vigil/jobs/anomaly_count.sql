-- Anomaly counts of the whole span, overall and per severity.
WITH {detection_input}
SELECT count(*) AS total, count(*) FILTER (WHERE severity = 'critical') AS critical,
       count(*) FILTER (WHERE severity = 'major') AS major, count(*) FILTER (WHERE severity = 'minor') AS minor
FROM anomalies
