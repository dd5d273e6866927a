-- Points of the whole span that fire rule_cpu_limit.
WITH {detection_input}
SELECT time, metric, device, v AS value, 'critical' AS severity, 'CPU >=90%' AS reason
FROM fired WHERE r4
