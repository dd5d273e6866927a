-- Kept messages with a non-empty latest reply, cut to the channel limit.
WITH kept AS (
    SELECT DISTINCT msg_id FROM alert_queue
    WHERE CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
               THEN json_array_length(json_keys(payload)) > 0 ELSE false END
),
best AS (
    SELECT msg_id, text FROM (
        SELECT msg_id, text,
               row_number() OVER (PARTITION BY msg_id ORDER BY replied_at DESC, text IS NULL, text DESC) AS rn
        FROM alert_replies
    ) WHERE rn = 1
)
SELECT b.msg_id, substring(b.text, 1, 1999) AS message
FROM best b JOIN kept k ON b.msg_id = k.msg_id
WHERE b.text IS NOT NULL AND b.text <> ''
