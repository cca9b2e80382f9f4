WITH attempts AS (
    SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed,
           row_number() OVER (PARTITION BY user_id ORDER BY seq) AS step
    FROM login_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, make_timestamp(a.ts * 1000000) AS first_fail_ts,
       make_timestamp(b.ts * 1000000) AS last_fail_ts, 'Two failed logins in a row within 2 seconds' AS msg
FROM attempts a JOIN attempts b ON b.user_id = a.user_id AND b.step = a.step + 1
WHERE a.failed AND b.failed AND b.ts - a.ts < 2
