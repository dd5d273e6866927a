-- Batch-layout log line of every anomaly.
WITH {detection_input}
SELECT time, metric, device,
       (CASE WHEN microsecond(time) % 1000000 = 0 THEN strftime(time, '%Y-%m-%dT%H:%M:%S')
             ELSE strftime(time, '%Y-%m-%dT%H:%M:%S.%f') END || '+00:00')
       || ' ' || coalesce(device, 'None') || ' ' || metric || ' ' || severity
       || ' value=' || printf('%.2f', value) || ' z=' || printf('%.2f', zscore) || ' -> ' || reason AS line
FROM anomalies
