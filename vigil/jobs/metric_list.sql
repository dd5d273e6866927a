-- Metric set of every request, sorted by code point.
SELECT request_id,
    CASE WHEN metrics_text IS NULL OR metrics_text = ''
         THEN ['connections_active', 'cpu_utilization', 'if_octets_in', 'if_octets_out', 'latency_ms', 'packet_loss']
         ELSE list_sort(list_distinct(list_filter(
                  list_transform(string_split(metrics_text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                  lambda x: x <> '')))
    END AS metrics
FROM detect_requests
