WITH attempts AS (
    SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS step
    FROM login_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), alerts AS (
    SELECT a.user_id, count(*) AS login_alerts
    FROM attempts a JOIN attempts b ON b.user_id = a.user_id AND b.step = a.step + 1
    WHERE a.failed AND b.failed AND b.ts - a.ts < 2
    GROUP BY ALL
), breaches AS (
    SELECT user_id, count(*) AS cap_breaches
    FROM (
        SELECT user_id
        FROM ad_click_log
        WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY user_id, ad_id, floor((ts + 8 * 3600) / 86400)::BIGINT
        HAVING count(*) > 100
    )
    GROUP BY ALL
), shopping AS (
    SELECT user_id, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
    FROM behavior_log
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, coalesce(login_alerts, 0) AS login_alerts, coalesce(cap_breaches, 0) AS cap_breaches,
       coalesce(views, 0) AS views, coalesce(buys, 0) AS buys
FROM (FROM alerts FULL JOIN breaches USING (user_id)) LEFT JOIN shopping USING (user_id)
