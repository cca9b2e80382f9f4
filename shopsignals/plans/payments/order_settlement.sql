WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS step
    FROM order_log
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
), facts AS (
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS created, min(ts) FILTER (event_type = 'pay') AS paid,
           nullif(first(tx_id ORDER BY step) FILTER (event_type = 'pay'), '') AS tx_id
    FROM events
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN created IS NULL THEN 'pay_without_create' WHEN paid IS NULL THEN 'timeout'
            WHEN paid < created + 900 THEN 'paid' ELSE 'paid_late' END AS status,
       make_timestamp(created * 1000000) AS create_ts, make_timestamp(paid * 1000000) AS pay_ts, f.tx_id,
       r.seq IS NOT NULL AS settled, make_timestamp(r.ts * 1000000) AS receipt_ts, r.pay_channel
FROM facts f LEFT JOIN receipt_log r ON r.tx_id = f.tx_id AND r.ts >= paid - 15 AND r.ts <= paid + 5
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.ts, r.seq) = 1
