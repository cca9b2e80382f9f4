WITH numbered AS (
    SELECT *, make_timestamp((ts + 8 * 3600) * 1000000)::DATE AS click_day,
           CASE WHEN user_id IS NOT NULL AND ad_id IS NOT NULL
                THEN row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY ts, seq) END AS number
    FROM ad_click_log
    WHERE ts IS NOT NULL
)
SELECT b.seq AS buy_seq, b.user_id, b.item_id, make_timestamp(b.ts * 1000000) AS buy_ts,
       c.seq AS click_seq, c.ad_id, make_timestamp(c.ts * 1000000) AS click_ts
FROM behavior_log b
LEFT JOIN (FROM numbered WHERE number <= 100) c ON c.user_id = b.user_id AND c.ts <= b.ts AND c.ts > b.ts - 86400
WHERE b.behavior = 'buy' AND b.user_id IS NOT NULL AND b.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
