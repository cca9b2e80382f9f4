WITH lines AS (
    SELECT seq, string_split(line, ',') AS field,
           list_transform(field, lambda text: CASE WHEN regexp_full_match(text, '[+-]?[0-9]+')
                                                   THEN try_cast(text AS BIGINT) END) AS number
    FROM landing_lines
    WHERE feed = 'receipt'
)
SELECT seq,
       nullif(field[1], '') AS tx_id,
       nullif(field[2], '') AS pay_channel,
       make_timestamp(number[3] * 1000000) AS event_ts
FROM lines
WHERE number[3] BETWEEN 0 AND 253402300799
