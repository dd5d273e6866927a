-- The whole span judged against baselines of its first seven days.
WITH {points_input},
stats_input AS (
    SELECT pts.* FROM pts, span WHERE pts.time < span.lo + INTERVAL 7 DAY
),
{detection_steps}
SELECT metric, device, time, unit, severity, reason, value, baseline_mean, baseline_std, zscore, hour
FROM anomalies
