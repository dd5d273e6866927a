-- Points of the whole span that fire rule_z_drop.
WITH {detection_input}
SELECT time, metric, device, CAST(printf('%.2f', z) AS DOUBLE) + 0.0 AS zscore, 'major' AS severity, 'z<=-3 drop' AS reason
FROM fired WHERE r3
