-- Points of the whole span that fire rule_night_traffic.
WITH {detection_input}
SELECT time, metric, device, v AS value, 'minor' AS severity, 'night traffic spike' AS reason
FROM fired WHERE r9
