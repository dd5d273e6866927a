-- The watch cursor over the replay ticks, stepped tick by tick with a recursive query.
-- Only ticks with anomalies need a step: after a quiet tick the cursor is that tick's time.
per_tick AS (
    SELECT t.tick, count(f.time) AS found, max(f.time) AS latest,
           lag(t.tick) OVER (ORDER BY t.tick) AS prev_tick
    FROM ticks t LEFT JOIN found f ON f.tick = t.tick GROUP BY t.tick
),
busy AS (
    SELECT tick, latest, prev_tick, row_number() OVER (ORDER BY tick) AS n,
           lag(tick) OVER (ORDER BY tick) AS prev_busy
    FROM per_tick WHERE latest IS NOT NULL
),
walk(n, tick, cursor_before, cursor) AS (
    SELECT n, tick, prev_tick,
           CASE WHEN prev_tick IS NULL OR latest > prev_tick THEN latest ELSE tick END
    FROM busy WHERE n = 1
    UNION ALL
    SELECT b.n, b.tick,
           CASE WHEN b.prev_busy = b.prev_tick THEN w.cursor ELSE b.prev_tick END,
           CASE WHEN b.latest > (CASE WHEN b.prev_busy = b.prev_tick THEN w.cursor ELSE b.prev_tick END)
                THEN b.latest ELSE b.tick END
    FROM walk w JOIN busy b ON b.n = w.n + 1
),
emitted AS (
    SELECT f.* FROM found f JOIN walk w ON f.tick = w.tick
    WHERE w.cursor_before IS NULL OR f.time > w.cursor_before
)
