WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS step
    FROM order_log
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
), creates AS (
    SELECT *, (SELECT min(ts) FROM events p
               WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.step > c.step AND p.ts < c.ts + 900) AS paid
    FROM events c
    WHERE event_type = 'create'
)
SELECT seq AS create_seq, order_id, CASE WHEN paid IS NULL THEN 'timeout' ELSE 'paid' END AS status,
       make_timestamp(coalesce(paid, ts + 900) * 1000000) AS decided_ts,
       'Order ' || order_id || CASE WHEN paid IS NULL THEN ' timed out at ' ELSE ' was paid at ' END
       || strftime(decided_ts, '%Y-%m-%d %H:%M:%S') || ' UTC' AS msg
FROM creates
