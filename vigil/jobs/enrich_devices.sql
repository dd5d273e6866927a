-- Every point with its inventory address, empty when unknown.
SELECT p.time AT TIME ZONE 'UTC' AS time, p.metric, p.device, p.value,
       coalesce(regexp_replace(d.ip, '^\s+|\s+$', '', 'g'), '') AS inventory_ip
FROM points p LEFT JOIN devices d ON p.device = d.device
