-- Points of the whole span that fire rule_latency_limit.
WITH {detection_input}
SELECT time, metric, device, v AS value, 'major' AS severity, 'latency >=150ms' AS reason
FROM fired WHERE r6
