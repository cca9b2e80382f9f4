WITH counts AS (
    SELECT make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end, category_id, item_id, count(*) AS cnt
    FROM behavior_log
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, category_id,
       (row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id))::INTEGER AS rank,
       item_id, cnt, cnt / sum(cnt) OVER (PARTITION BY window_end, category_id) AS view_share
FROM counts
QUALIFY rank <= 5
