WITH events AS (
    SELECT 'login_log' AS source_table, seq, user_id::VARCHAR AS event_key, ts, 3 AS least_lag FROM login_log
    UNION ALL SELECT 'order_log', seq, order_id::VARCHAR, ts, 1 FROM order_log
    UNION ALL SELECT 'receipt_log', seq, tx_id, ts, 1 FROM receipt_log
    UNION ALL SELECT 'ad_click_log', seq, user_id::VARCHAR, ts, 1 FROM ad_click_log
    UNION ALL SELECT 'behavior_log', seq, user_id::VARCHAR, ts, 1 FROM behavior_log
), judged AS (
    SELECT *, max(ts) OVER (PARTITION BY source_table ORDER BY seq) AS newest FROM events
)
SELECT source_table, seq, event_key, make_timestamp(ts * 1000000) AS event_ts,
       make_timestamp(newest * 1000000) AS newest_ts, newest - ts AS lag_seconds
FROM judged
WHERE newest - ts >= least_lag
