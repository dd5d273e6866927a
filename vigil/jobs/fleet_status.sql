-- Every inventory device and every device that only reports, with its points and anomalies.
WITH {detection_input},
names AS (
    SELECT device FROM devices UNION SELECT device FROM points WHERE device IS NOT NULL
)
SELECT n.device, d.device IS NOT NULL AS listed, lower(trim(d.site)) AS site,
       (SELECT max(time) FROM points p WHERE p.device = n.device) AS last_seen,
       (SELECT count(*) FROM points p WHERE p.device = n.device) AS points,
       (SELECT count(*) FROM anomalies a WHERE a.device = n.device AND severity = 'critical') AS critical,
       (SELECT count(*) FROM anomalies a WHERE a.device = n.device AND severity = 'major') AS major,
       (SELECT count(*) FROM anomalies a WHERE a.device = n.device AND severity = 'minor') AS minor
FROM names n LEFT JOIN devices d ON d.device = n.device
