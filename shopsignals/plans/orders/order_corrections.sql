WITH judged AS (
    SELECT *, max(ts) OVER (ORDER BY seq) > ts AS is_late FROM order_log WHERE ts IS NOT NULL
), creates AS (
    SELECT c.seq, c.order_id, c.ts, c.is_late, min(p.ts) AS paid,
           min(p.ts) FILTER (NOT p.is_late AND NOT c.is_late) AS old_paid
    FROM judged c
    LEFT JOIN judged p ON p.order_id = c.order_id AND p.event_type = 'pay'
                          AND (p.ts, p.seq) > (c.ts, c.seq) AND p.ts < c.ts + 900
    WHERE c.event_type = 'create' AND c.order_id IS NOT NULL
    GROUP BY ALL
)
SELECT seq AS create_seq, order_id, make_timestamp(ts * 1000000) AS create_ts,
       CASE WHEN is_late THEN NULL WHEN old_paid IS NULL THEN 'timeout' ELSE 'paid' END AS old_status,
       make_timestamp(old_paid * 1000000) AS old_pay_ts,
       CASE WHEN paid IS NULL THEN 'timeout' ELSE 'paid' END AS status, make_timestamp(paid * 1000000) AS pay_ts
FROM creates
WHERE is_late OR paid IS DISTINCT FROM old_paid
