WITH hashed AS (
    SELECT seq, user_id, ts, make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
           list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                       lambda total, code: (total * 61 + code) % 536870912) AS bit_offset
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
), first_views AS (
    SELECT * FROM hashed QUALIFY row_number() OVER (PARTITION BY window_end, bit_offset ORDER BY seq) = 1
)
SELECT seq, window_end, user_id, bit_offset, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS cnt
FROM first_views
