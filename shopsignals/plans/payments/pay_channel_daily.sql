WITH lags AS (
    SELECT *, ts - (SELECT min(ts) FROM order_log p WHERE p.event_type = 'pay' AND p.tx_id = nullif(r.tx_id, '')) AS lag
    FROM receipt_log r
    WHERE ts IS NOT NULL
)
SELECT make_timestamp(ts * 1000000)::DATE AS receipt_day, pay_channel, count(*) AS receipt_count,
       count(*) FILTER (lag BETWEEN -3 AND 5) AS on_time, count(*) FILTER (lag NOT BETWEEN -3 AND 5) AS off_time,
       count(*) FILTER (lag IS NULL) AS no_payment, avg(lag) AS mean_lag, max(lag) AS max_lag
FROM lags
GROUP BY ALL
