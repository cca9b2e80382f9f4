WITH numbered AS (
    SELECT *, make_timestamp((ts + 8 * 3600) * 1000000)::DATE AS click_day,
           CASE WHEN user_id IS NOT NULL AND ad_id IS NOT NULL
                THEN row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY ts, seq) END AS number
    FROM ad_click_log
    WHERE ts IS NOT NULL
)
SELECT ad_id, click_day, count(*) AS click_count, count(DISTINCT user_id) AS clickers,
       count(*) FILTER (number = 101) AS offenders, count(*) FILTER (coalesce(number, 0) <= 100) AS passed,
       count(*) FILTER (number > 100) AS dropped, dropped / click_count AS dropped_share
FROM numbered
WHERE ad_id IS NOT NULL
GROUP BY ad_id, click_day
