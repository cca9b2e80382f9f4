WITH arrivals AS (
    SELECT *, coalesce(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       >= (floor(ts / 3600)::BIGINT + 1) * 3600, false) AS is_late
    FROM behavior_log
    WHERE ts IS NOT NULL
)
SELECT make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(*) FILTER (NOT is_late) AS cnt, count(*) FILTER (is_late) AS dropped
FROM arrivals
WHERE behavior = 'pv'
GROUP BY ALL
