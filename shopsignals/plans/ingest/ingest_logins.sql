WITH lines AS (
    SELECT seq, string_split(line, ',') AS field,
           list_transform(field, lambda text: CASE WHEN regexp_full_match(text, '[+-]?[0-9]+')
                                                   THEN try_cast(text AS BIGINT) END) AS number
    FROM landing_lines
    WHERE feed = 'login'
)
SELECT seq,
       number[1] AS user_id,
       nullif(field[2], '') AS ip,
       nullif(field[3], '') AS event_type,
       make_timestamp(number[4] * 1000000) AS event_ts
FROM lines
WHERE user_id IS NOT NULL
  AND number[4] BETWEEN 0 AND 253402300799
