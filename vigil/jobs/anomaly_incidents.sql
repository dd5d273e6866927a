-- Anomalies of a device in time order; a pause of more than an hour starts a new incident.
WITH {detection_input},
marked AS (
    SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 1 HOUR, true) AS opens
    FROM anomalies WINDOW w AS (PARTITION BY device ORDER BY time)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY device ORDER BY time) AS incident FROM marked
)
SELECT device, min(time) AS start, max(time) AS "end", count(*) AS anomalies,
       list_sort(list(DISTINCT metric)) AS metrics,
       CASE WHEN bool_or(severity = 'critical') THEN 'critical' WHEN bool_or(severity = 'major') THEN 'major' ELSE 'minor' END AS severity
FROM numbered GROUP BY device, incident
