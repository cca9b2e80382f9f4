WITH events AS (
    SELECT 'behavior_log' AS source_table, seq, ts FROM behavior_log
    UNION ALL SELECT 'ad_click_log', seq, ts FROM ad_click_log
    UNION ALL SELECT 'login_log', seq, ts FROM login_log
    UNION ALL SELECT 'order_log', seq, ts FROM order_log
    UNION ALL SELECT 'receipt_log', seq, ts FROM receipt_log
), lags AS (
    SELECT source_table, max(ts) OVER (PARTITION BY source_table ORDER BY seq) - ts AS lag
    FROM events
    WHERE ts IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY lag) AS place,
           count(*) OVER (PARTITION BY source_table) AS total
    FROM lags
)
SELECT source_table, count(*) AS row_count, count(*) FILTER (lag > 0) AS out_of_order,
       count(*) FILTER (lag > 3) AS over_3s, count(*) FILTER (lag > 60) AS over_60s,
       min(lag) FILTER (place * 100 >= total * 99) AS p99_lag, max(lag) AS max_lag
FROM placed
GROUP BY ALL
