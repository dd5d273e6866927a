-- Every stored reply cut to its first 1999 code points.
SELECT msg_id, replied_at AT TIME ZONE 'UTC' AS replied_at, substring(text, 1, 1999) AS message
FROM alert_replies
