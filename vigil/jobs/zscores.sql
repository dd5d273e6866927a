-- Every detection input point with mean, guarded deviation and z-score.
WITH {detection_input}
SELECT time, metric, device, value, mean, s, z FROM judged
