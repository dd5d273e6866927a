-- Points of the whole span that fire rule_night_cpu.
WITH {detection_input}
SELECT time, metric, device, v AS value, 'minor' AS severity, 'night CPU spike' AS reason
FROM fired WHERE r10
