WITH hashed AS (
    SELECT seq, user_id, ts, make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
           list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                       lambda total, code: (total * 61 + code) % 536870912) AS bit_offset
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
), visits AS (
    SELECT DISTINCT make_timestamp(ts * 1000000)::DATE AS visit_day, bit_offset FROM hashed
), days AS (
    SELECT visit_day, count(*) AS cnt, count(*) FILTER (visit_day = first_day) AS new_cnt
    FROM (SELECT *, min(visit_day) OVER (PARTITION BY bit_offset) AS first_day FROM visits)
    GROUP BY ALL
)
SELECT *, (sum(new_cnt) OVER (ORDER BY visit_day))::BIGINT AS total_cnt FROM days
