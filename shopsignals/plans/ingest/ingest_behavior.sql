WITH lines AS (
    SELECT seq, string_split(line, ',') AS field,
           list_transform(field, lambda text: CASE WHEN regexp_full_match(text, '[+-]?[0-9]+')
                                                   THEN try_cast(text AS BIGINT) END) AS number
    FROM landing_lines
    WHERE feed = 'behavior'
)
SELECT seq,
       number[1] AS user_id,
       number[2] AS item_id,
       try_cast(number[3] AS INTEGER) AS category_id,
       nullif(field[4], '') AS behavior,
       make_timestamp(number[5] * 1000000) AS event_ts
FROM lines
WHERE user_id IS NOT NULL
  AND item_id IS NOT NULL
  AND category_id IS NOT NULL
  AND number[5] BETWEEN 0 AND 253402300799
