WITH visits AS (
    SELECT DISTINCT user_id, floor(ts / 300)::BIGINT AS pane
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT make_timestamp((pane + step) * 300 * 1000000) AS window_end, count(DISTINCT user_id) AS cnt
FROM (SELECT *, unnest(range(1, 289)) AS step FROM visits)
GROUP BY ALL
