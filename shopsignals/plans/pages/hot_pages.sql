WITH tokens AS (
    SELECT seq, string_split(line, ' ') AS token, try_strptime(token[4], '%d/%m/%Y:%H:%M:%S') AS event_ts
    FROM access_log
), requests AS (
    SELECT seq, token[1] AS ip, token[2] AS user_id, event_ts, token[6] AS method, token[7] AS url,
           epoch(event_ts)::BIGINT AS ts
    FROM tokens
    WHERE strftime(event_ts, '%d/%m/%Y:%H:%M:%S') = token[4] AND token[7] <> ''
), windowed AS (
    SELECT *, (floor(ts / 5)::BIGINT + unnest(range(1, 121))) * 5 AS closes FROM requests WHERE method = 'GET'
), counts AS (
    SELECT closes, url, count(*) AS cnt FROM windowed GROUP BY ALL
)
SELECT make_timestamp(closes * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY closes ORDER BY cnt DESC, url))::INTEGER AS rank, url, cnt
FROM counts
QUALIFY rank <= 3
