WITH tokens AS (
    SELECT seq, string_split(line, ' ') AS token, try_strptime(token[4], '%d/%m/%Y:%H:%M:%S') AS event_ts
    FROM access_log
), requests AS (
    SELECT seq, token[1] AS ip, token[2] AS user_id, event_ts, token[6] AS method, token[7] AS url,
           epoch(event_ts)::BIGINT AS ts
    FROM tokens
    WHERE strftime(event_ts, '%d/%m/%Y:%H:%M:%S') = token[4] AND token[7] <> ''
), stamped AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark
    FROM requests
), windowed AS (
    SELECT *, (floor(ts / 5)::BIGINT + unnest(range(1, 121))) * 5 AS closes FROM stamped WHERE method = 'GET'
)
SELECT seq, make_timestamp(closes * 1000000) AS window_end, url,
       row_number() OVER (PARTITION BY closes, url ORDER BY seq) AS cnt
FROM windowed
QUALIFY watermark >= closes AND watermark < closes + 60
