WITH attempts AS (
    SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS step
    FROM login_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (NOT failed)
              OVER (PARTITION BY user_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM attempts
), failures AS (
    SELECT user_id, run, count(*) AS fail_count, min(ts) AS first_fail, max(ts) AS last_fail
    FROM runs
    WHERE failed
    GROUP BY ALL
)
SELECT seq, user_id, ip, make_timestamp(ts * 1000000) AS success_ts, fail_count,
       make_timestamp(first_fail * 1000000) AS first_fail_ts,
       CASE WHEN ip IS NOT NULL THEN NOT EXISTS (
           FROM attempts e WHERE e.user_id = s.user_id AND e.ip = s.ip AND e.event_type = 'success' AND e.step < s.step
       ) END AS new_ip
FROM runs s JOIN failures USING (user_id, run)
WHERE event_type = 'success' AND fail_count >= 3 AND ts - last_fail < 60
