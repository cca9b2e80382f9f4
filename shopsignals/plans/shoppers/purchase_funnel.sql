WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, seq) AS step
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
), viewed AS (
    SELECT * FROM events WHERE behavior = 'pv' QUALIFY step = min(step) OVER (PARTITION BY user_id, item_id)
), carted AS (
    SELECT *, (SELECT min(step) FROM events e
               WHERE e.user_id = v.user_id AND e.item_id = v.item_id
                 AND e.behavior = 'cart' AND e.step > v.step) AS cart
    FROM viewed v
), bought AS (
    SELECT *, (SELECT min(step) FROM events e
               WHERE e.user_id = c.user_id AND e.item_id = c.item_id
                 AND e.behavior = 'buy' AND e.step > c.cart) AS buy
    FROM carted c
)
SELECT category_id, count(*) AS viewed, count(cart) AS carted, count(buy) AS bought FROM bought GROUP BY ALL
