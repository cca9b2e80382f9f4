SELECT make_timestamp((floor(ts / 60)::BIGINT + step) * 60 * 1000000) AS window_end, ip,
       count(DISTINCT user_id) AS account_count, count(*) AS fail_count
FROM (SELECT *, unnest(range(1, 11)) AS step FROM login_log)
WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
HAVING account_count >= 5
