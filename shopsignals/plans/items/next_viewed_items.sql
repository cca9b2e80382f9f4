WITH steps AS (
    SELECT user_id, item_id, lead(item_id) OVER trail AS next_item_id, lead(ts) OVER trail - ts AS gap
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, seq)
), moves AS (
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS user_count
    FROM steps
    WHERE item_id <> next_item_id AND gap < 1800
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY user_count DESC, next_item_id))::INTEGER AS rank,
       next_item_id, user_count
FROM moves
QUALIFY rank <= 5
