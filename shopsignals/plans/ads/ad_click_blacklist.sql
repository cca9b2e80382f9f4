WITH numbered AS (
    SELECT *, make_timestamp((ts + 8 * 3600) * 1000000)::DATE AS click_day,
           CASE WHEN user_id IS NOT NULL AND ad_id IS NOT NULL
                THEN row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY ts, seq) END AS number
    FROM ad_click_log
    WHERE ts IS NOT NULL
)
SELECT user_id, ad_id, click_day, seq, make_timestamp(ts * 1000000) AS click_ts,
       'More than 100 clicks on this ad in one day' AS msg
FROM numbered
WHERE number = 101
