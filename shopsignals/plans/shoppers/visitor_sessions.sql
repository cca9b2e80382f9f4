WITH gaps AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) >= 1800, true) AS starts
    FROM behavior_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), visits AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM gaps
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS start_ts, make_timestamp(max(ts) * 1000000) AS end_ts,
       count(*) AS event_count, count(*) FILTER (behavior = 'pv') AS views,
       count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT item_id) AS item_count
FROM visits
GROUP BY user_id, visit
