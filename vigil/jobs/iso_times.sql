-- ISO-8601 text of every anomaly time: +00:00 offset, six fraction digits only when non-zero.
WITH {detection_input}
SELECT time, metric, device,
       CASE WHEN microsecond(time) % 1000000 = 0 THEN strftime(time, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(time, '%Y-%m-%dT%H:%M:%S.%f') END || '+00:00' AS iso
FROM anomalies
