WITH RECURSIVE attempts AS (
    SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS step
    FROM login_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), walked AS (
    -- opener and opened identify the burst that an attempt falls in; a success outside one is its own.
    SELECT user_id, step, ts, failed, step AS opener, ts AS opened FROM attempts WHERE step = 1
    UNION ALL
    SELECT a.user_id, a.step, a.ts, a.failed,
           CASE WHEN w.failed AND a.ts <= w.opened + 2 THEN w.opener ELSE a.step END,
           CASE WHEN w.failed AND a.ts <= w.opened + 2 THEN w.opened ELSE a.ts END
    FROM walked w JOIN attempts a ON a.user_id = w.user_id AND a.step = w.step + 1
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS first_fail_ts, make_timestamp(max(ts) * 1000000) AS last_fail_ts,
       count(*) AS fail_count, count(*) || ' failed logins within 2 seconds' AS msg
FROM walked
GROUP BY user_id, opener
HAVING bool_and(failed) AND count(*) >= 2
