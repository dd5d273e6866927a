-- Fired rule names, severity and reason of every anomalous point.
WITH {detection_input}
SELECT time, metric, device,
       list_filter([CASE WHEN r1 THEN 'rule_z_critical' END, CASE WHEN r2 THEN 'rule_z_major' END,
                    CASE WHEN r3 THEN 'rule_z_drop' END, CASE WHEN r4 THEN 'rule_cpu_limit' END,
                    CASE WHEN r5 THEN 'rule_loss_limit' END, CASE WHEN r6 THEN 'rule_latency_limit' END,
                    CASE WHEN r7 THEN 'rule_bandwidth_limit' END, CASE WHEN r8 THEN 'rule_connections_limit' END,
                    CASE WHEN r9 THEN 'rule_night_traffic' END, CASE WHEN r10 THEN 'rule_night_cpu' END],
                   lambda x: x IS NOT NULL) AS rules,
       severity, reason
FROM anomalies
