WITH payments AS (
    SELECT tx_id, count(*) AS pays, min(ts) AS paid
    FROM order_log
    WHERE event_type = 'pay' AND ts IS NOT NULL AND tx_id <> ''
    GROUP BY ALL
), receipts AS (
    SELECT tx_id, count(*) AS receipts, min(ts) AS received
    FROM receipt_log
    WHERE ts IS NOT NULL AND tx_id <> ''
    GROUP BY ALL
)
SELECT tx_id,
       CASE WHEN received IS NULL THEN 'no_receipt' WHEN paid IS NULL THEN 'no_payment'
            WHEN pays > 1 THEN 'repeated_payment' WHEN r.receipts > 1 THEN 'repeated_receipt'
            WHEN received - paid < -3 THEN 'receipt_early' WHEN received - paid > 5 THEN 'receipt_late' END AS reason,
       coalesce(pays, 0) AS pay_count, coalesce(r.receipts, 0) AS receipt_count, received - paid AS lag_seconds
FROM payments FULL JOIN receipts r USING (tx_id)
WHERE reason IS NOT NULL
