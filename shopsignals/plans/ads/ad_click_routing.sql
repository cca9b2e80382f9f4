WITH numbered AS (
    SELECT *, make_timestamp((ts + 8 * 3600) * 1000000)::DATE AS click_day,
           CASE WHEN user_id IS NOT NULL AND ad_id IS NOT NULL
                THEN row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY ts, seq) END AS number
    FROM ad_click_log
    WHERE ts IS NOT NULL
)
SELECT seq, user_id, ad_id, province, city, make_timestamp(ts * 1000000) AS click_ts,
       CASE WHEN number > 101 THEN 'blocked' WHEN number = 101 THEN 'warned' ELSE 'passed' END AS status
FROM numbered
