-- One reply per message: latest replied_at, then greatest text, null text last.
SELECT msg_id, replied_at, text FROM (
    SELECT msg_id, replied_at AT TIME ZONE 'UTC' AS replied_at, text,
           row_number() OVER (PARTITION BY msg_id ORDER BY replied_at DESC, text IS NULL, text DESC) AS rn
    FROM alert_replies
) WHERE rn = 1
