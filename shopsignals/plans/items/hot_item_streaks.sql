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
), breaks AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
              IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS starts
    FROM ranked
), streaks AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY item_id ORDER BY window_end) AS streak FROM breaks
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM streaks
GROUP BY item_id, streak
