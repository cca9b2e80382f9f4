SELECT make_timestamp(ts_ms * 1000)::DATE AS event_day, channel, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (behavior = 'CLICK') AS clickers,
       count(DISTINCT user_id) FILTER (behavior = 'PURCHASE') AS purchasers,
       count(DISTINCT user_id) FILTER (behavior = 'UNINSTALL') AS uninstallers,
       purchasers / user_count AS purchase_rate, uninstallers / user_count AS uninstall_rate
FROM marketing_log
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY event_day, channel
