-- Anomaly fields of every kept message; a missing key or a value of the wrong JSON kind is null.
WITH kept AS (
    SELECT msg_id, payload FROM alert_queue
    WHERE CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
               THEN json_array_length(json_keys(payload)) > 0 ELSE false END
)
SELECT msg_id,
    CASE WHEN json_type(payload, '$.metric') = 'VARCHAR' THEN json_extract_string(payload, '$.metric') END AS metric,
    CASE WHEN json_type(payload, '$.device') = 'VARCHAR' THEN json_extract_string(payload, '$.device') END AS device,
    CAST(CASE WHEN json_type(payload, '$.time') = 'VARCHAR' THEN json_extract_string(payload, '$.time') END
         AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS time,
    CASE WHEN json_type(payload, '$.unit') = 'VARCHAR' THEN json_extract_string(payload, '$.unit') END AS unit,
    CASE WHEN json_type(payload, '$.severity') = 'VARCHAR' THEN json_extract_string(payload, '$.severity') END AS severity,
    CASE WHEN json_type(payload, '$.reason') = 'VARCHAR' THEN json_extract_string(payload, '$.reason') END AS reason,
    CASE WHEN json_type(payload, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.value') AS DOUBLE) END AS value,
    CASE WHEN json_type(payload, '$.baseline_mean') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.baseline_mean') AS DOUBLE) END AS baseline_mean,
    CASE WHEN json_type(payload, '$.baseline_std') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.baseline_std') AS DOUBLE) END AS baseline_std,
    CASE WHEN json_type(payload, '$.zscore') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.zscore') AS DOUBLE) END AS zscore,
    CASE WHEN json_type(payload, '$.context.hour') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.context.hour') AS INTEGER) END AS hour
FROM kept
