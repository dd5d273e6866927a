-- Time of the latest anomaly of the whole span.
WITH {detection_input}
SELECT max(time) AS latest FROM anomalies
