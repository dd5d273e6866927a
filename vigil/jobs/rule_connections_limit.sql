-- Points of the whole span that fire rule_connections_limit.
WITH {detection_input}
SELECT time, metric, device, v AS value, 'major' AS severity, 'connections surge' AS reason
FROM fired WHERE r8
