-- Per tick: anomalies found, anomalies passed on and the cursor afterwards.
-- params: interval_us=60000000 lookback_us=3600000000
WITH RECURSIVE {replay_input},
{cursor_steps},
sent AS (SELECT tick, count(*) AS emitted FROM emitted GROUP BY tick)
SELECT p.tick, p.found, coalesce(s.emitted, 0) AS emitted, coalesce(w.cursor, p.tick) AS cursor
FROM per_tick p LEFT JOIN walk w ON w.tick = p.tick LEFT JOIN sent s ON s.tick = p.tick
