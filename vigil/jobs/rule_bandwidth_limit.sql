-- Points of the whole span that fire rule_bandwidth_limit.
WITH {detection_input}
SELECT time, metric, device, v AS value, 'major' AS severity, 'bandwidth very high' AS reason
FROM fired WHERE r7
