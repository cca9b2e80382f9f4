SELECT min(seq) AS seq, order_id, event_type, tx_id, make_timestamp(ts * 1000000) AS event_ts
FROM order_log
WHERE order_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
