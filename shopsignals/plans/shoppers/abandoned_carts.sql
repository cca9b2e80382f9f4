WITH carts AS (
    SELECT *, (SELECT min(ts) FROM behavior_log b
               WHERE b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy'
                 AND (b.ts > c.ts OR b.ts = c.ts AND b.seq > c.seq)) AS bought
    FROM behavior_log c
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'cart'
)
SELECT seq, user_id, item_id, make_timestamp(ts * 1000000) AS cart_ts,
       make_timestamp((ts + 3600) * 1000000) AS deadline_ts, make_timestamp(bought * 1000000) AS late_buy_ts
FROM carts
WHERE bought IS NULL OR bought >= ts + 3600
