SELECT make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(*) AS views, count(DISTINCT user_id) AS visitors
FROM behavior_log
WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY ALL
