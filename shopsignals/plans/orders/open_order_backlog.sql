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
SELECT make_timestamp(moment * 1000000) AS minute_ts, count(*) AS open_orders
FROM (SELECT *, (created // 60 + unnest(range(0, 17))) * 60 AS moment FROM facts)
WHERE created <= moment AND moment < least(paid, created + 900)
GROUP BY ALL
