WITH payments AS (
    SELECT *, CASE WHEN ts IS NOT NULL AND tx_id <> ''
                   THEN row_number() OVER (PARTITION BY tx_id ORDER BY ts NULLS LAST, seq) END AS number
    FROM order_log
    WHERE event_type = 'pay'
), receipts AS (
    SELECT *, CASE WHEN ts IS NOT NULL AND tx_id <> ''
                   THEN row_number() OVER (PARTITION BY tx_id ORDER BY ts NULLS LAST, seq) END AS number
    FROM receipt_log
)
SELECT CASE WHEN r.seq IS NULL THEN 'unmatched_pay' WHEN p.seq IS NULL THEN 'unmatched_receipt'
            ELSE 'matched' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, make_timestamp(p.ts * 1000000) AS pay_ts,
       r.seq AS receipt_seq, r.pay_channel, make_timestamp(r.ts * 1000000) AS receipt_ts
FROM payments p
FULL JOIN receipts r ON r.tx_id = p.tx_id AND r.number = p.number AND r.ts >= p.ts - 3 AND r.ts <= p.ts + 5
