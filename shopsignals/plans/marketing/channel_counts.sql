WITH panes AS (
    SELECT channel, behavior, floor(ts_ms / 5000)::BIGINT + 1 AS tick, count(*) AS events
    FROM marketing_log
    WHERE behavior <> 'UNINSTALL' AND ts_ms IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT channel, behavior, unnest(range(block * 17280, (block + 2) * 17280)) AS tick, 0 AS events
    FROM (SELECT DISTINCT channel, behavior, floor(tick / 17280)::BIGINT AS block FROM panes)
), dense AS (
    SELECT channel, behavior, tick, sum(events) AS events FROM (FROM panes UNION ALL FROM grid) GROUP BY ALL
)
SELECT make_timestamp((tick - 17280) * 5000000) AS window_start, make_timestamp(tick * 5000000) AS window_end,
       channel, behavior,
       (sum(events) OVER (PARTITION BY channel, behavior ORDER BY tick ROWS 17279 PRECEDING))::BIGINT AS cnt
FROM dense
QUALIFY cnt > 0
