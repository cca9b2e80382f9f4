WITH periods AS (
    SELECT user_id, behavior, unnest(['hour', 'day', 'all']) AS grain,
           unnest([floor(ts / 3600)::BIGINT * 3600, floor(ts / 86400)::BIGINT * 86400, NULL]) AS period
    FROM behavior_log
    WHERE behavior IN ('pv', 'buy') AND ts IS NOT NULL
)
SELECT grain, make_timestamp(period * 1000000) AS period_start,
       count(*) FILTER (behavior = 'pv') AS views, count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
       count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM periods
GROUP BY ALL
