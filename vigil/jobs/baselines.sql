-- Mean and sample deviation of every series over the whole span.
WITH {detection_input}
SELECT metric, device, n, mean, std FROM stats
