-- Anomalies of consecutive one-hour windows over the whole span.
-- params: interval_us=3600000000 lookback_us=3600000000
WITH {replay_input}
SELECT tick, metric, device, time, unit, severity, reason, value, baseline_mean, baseline_std, zscore, hour
FROM found
