WITH panes AS (
    SELECT province, floor(ts / 5)::BIGINT + 1 AS tick, count(*) AS clicks FROM ad_click_log WHERE ts IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT province, unnest(range(block * 720, (block + 2) * 720)) AS tick, 0 AS clicks
    FROM (SELECT DISTINCT province, floor(tick / 720)::BIGINT AS block FROM panes)
), dense AS (
    SELECT province, tick, sum(clicks) AS clicks FROM (FROM panes UNION ALL FROM grid) GROUP BY ALL
)
SELECT make_timestamp(tick * 5000000) AS window_end, province,
       (sum(clicks) OVER (PARTITION BY province ORDER BY tick ROWS 719 PRECEDING))::BIGINT AS cnt
FROM dense
QUALIFY cnt > 0
