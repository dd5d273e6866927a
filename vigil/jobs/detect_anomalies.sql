-- Anomalies of the whole point table with the default metrics and floor.
WITH {detection_input}
SELECT metric, device, time, unit, severity, reason, value, baseline_mean, baseline_std, zscore, hour
FROM anomalies
