WITH RECURSIVE payments AS (
    SELECT *, CASE WHEN ts IS NOT NULL AND tx_id <> ''
                   THEN row_number() OVER (PARTITION BY tx_id ORDER BY ts NULLS LAST, seq) END AS number
    FROM order_log
    WHERE event_type = 'pay'
), receipts AS (
    SELECT *, CASE WHEN ts IS NOT NULL AND tx_id <> ''
                   THEN row_number() OVER (PARTITION BY tx_id ORDER BY ts NULLS LAST, seq) END AS number
    FROM receipt_log
), heads AS (
    -- The oldest unsettled payment and receipt either match, or the one whose wait ran out is passed over.
    SELECT tx_id, number AS pay, number AS receipt FROM payments WHERE number = 1
    UNION ALL
    SELECT h.tx_id, pay + (r.ts >= p.ts - 3)::INTEGER, receipt + (r.ts <= p.ts + 5)::INTEGER
    FROM heads h
    JOIN payments p ON p.tx_id = h.tx_id AND p.number = h.pay
    JOIN receipts r ON r.tx_id = h.tx_id AND r.number = h.receipt
), matches AS (
    SELECT p.seq AS matched_pay, r.seq AS matched_receipt
    FROM heads h
    JOIN payments p ON p.tx_id = h.tx_id AND p.number = h.pay
    JOIN receipts r ON r.tx_id = h.tx_id AND r.number = h.receipt
    WHERE r.ts - p.ts BETWEEN -3 AND 5
)
SELECT CASE WHEN r.seq IS NULL THEN 'unmatched_pay' WHEN p.seq IS NULL THEN 'unmatched_receipt'
            ELSE 'matched' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, make_timestamp(p.ts * 1000000) AS pay_ts,
       r.seq AS receipt_seq, r.pay_channel, make_timestamp(r.ts * 1000000) AS receipt_ts
FROM payments p LEFT JOIN matches ON matched_pay = p.seq FULL JOIN receipts r ON matched_receipt = r.seq
