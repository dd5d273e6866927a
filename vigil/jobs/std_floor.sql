-- Guarded deviation of every series with the default floor.
WITH {detection_input}
SELECT metric, device, std, CASE WHEN std > 0 THEN greatest(std, 1e-6) END AS s FROM stats
