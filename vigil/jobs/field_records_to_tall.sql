-- Usable value records of the field-record export.
SELECT _time AT TIME ZONE 'UTC' AS time, _measurement AS metric, device,
       CAST(trim(_value) AS DOUBLE) AS value
FROM field_records
WHERE _field = 'value'
  AND regexp_full_match(trim(_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(trim(_value) AS DOUBLE))
