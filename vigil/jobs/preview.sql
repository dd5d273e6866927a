-- The earliest twenty anomalies of the whole span (ties on the sort keys are interchangeable).
WITH {detection_input}
SELECT metric, device, time, unit, severity, reason, value, baseline_mean, baseline_std, zscore, hour
FROM anomalies ORDER BY time, metric NULLS FIRST, device NULLS FIRST LIMIT 20
