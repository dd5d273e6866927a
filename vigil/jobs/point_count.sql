-- Rows stored and quarantined by a bulk load of the point table.
SELECT count(*) FILTER (WHERE metric IS NOT NULL AND isfinite(value)) AS stored,
       count(*) FILTER (WHERE NOT (metric IS NOT NULL AND coalesce(isfinite(value), false))) AS quarantined
FROM points
