-- Every anomaly of the whole span as one record.
WITH {detection_input}
SELECT {'metric': metric, 'device': device, 'time': time, 'unit': unit, 'severity': severity,
        'reason': reason, 'value': value, 'baseline_mean': baseline_mean, 'baseline_std': baseline_std,
        'zscore': zscore, 'context': {'hour': hour}} AS anomaly
FROM anomalies
