WITH counts AS (
    SELECT make_timestamp((floor(ts / 300)::BIGINT + step) * 300 * 1000000) AS window_end, item_id, count(*) AS cnt
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM behavior_log)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id))::INTEGER AS rank,
           item_id, cnt
    FROM counts
    QUALIFY rank <= 5
)
SELECT * FROM ranked
