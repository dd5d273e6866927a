-- Queued messages whose payload is a JSON object with at least one key.
SELECT msg_id, enqueued_at AT TIME ZONE 'UTC' AS enqueued_at, payload
FROM alert_queue
WHERE CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
           THEN json_array_length(json_keys(payload)) > 0 ELSE false END
