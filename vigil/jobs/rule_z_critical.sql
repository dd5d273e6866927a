-- Points of the whole span that fire rule_z_critical.
WITH {detection_input}
SELECT time, metric, device, CAST(printf('%.2f', z) AS DOUBLE) + 0.0 AS zscore, 'critical' AS severity, 'z>=4 spike vs mean ' || printf('%.2f', mean) AS reason
FROM fired WHERE r1
