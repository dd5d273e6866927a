-- Anomalies passed on by the watch cursor: 60 s ticks, 60 min lookback, over the whole span.
-- params: interval_us=60000000 lookback_us=3600000000
WITH RECURSIVE {replay_input},
{cursor_steps}
SELECT tick, metric, device, time, unit, severity, reason, value, baseline_mean, baseline_std, zscore, hour
FROM emitted
