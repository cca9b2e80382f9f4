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
       CASE WHEN created IS NULL THEN 'pay_without_create' WHEN paid < created + 900 THEN 'paid'
            WHEN paid IS NOT NULL THEN 'paid_late'
            WHEN (SELECT max(ts) FROM events) >= created + 900 THEN 'timeout' ELSE 'open' END AS status,
       make_timestamp(created * 1000000) AS create_ts, make_timestamp(paid * 1000000) AS pay_ts, tx_id
FROM facts
