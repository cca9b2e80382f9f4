SELECT p.tx_id, p.seq AS pay_seq, p.order_id, make_timestamp(p.ts * 1000000) AS pay_ts,
       r.seq AS receipt_seq, r.pay_channel, make_timestamp(r.ts * 1000000) AS receipt_ts
FROM order_log p JOIN receipt_log r ON r.tx_id = p.tx_id AND r.ts - p.ts BETWEEN -15 AND 5
WHERE p.event_type = 'pay' AND p.tx_id <> ''
