-- Points of the whole span that fire rule_loss_limit.
WITH {detection_input}
SELECT time, metric, device, v AS value, 'critical' AS severity, 'loss >=2%' AS reason
FROM fired WHERE r5
