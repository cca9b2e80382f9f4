SELECT make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end, count(DISTINCT user_id) AS cnt
FROM behavior_log
WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
