WITH visits AS (
    SELECT DISTINCT user_id, make_timestamp(ts * 1000000)::DATE AS visit_day
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
), cohorts AS (
    SELECT user_id, min(visit_day) AS cohort_day, count(*) OVER (PARTITION BY min(visit_day)) AS cohort_size
    FROM visits
    GROUP BY user_id
)
SELECT cohort_day, (visit_day - cohort_day)::INTEGER AS days_later, count(*) AS visitors, cohort_size,
       count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (user_id)
GROUP BY cohort_day, days_later, cohort_size
