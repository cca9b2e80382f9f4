WITH RECURSIVE events AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS step
    FROM order_log
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
), walked AS (
    -- opener is the event whose wait an event falls in; closes tells whether the event ends that wait.
    SELECT order_id, step, ts, event_type, {'seq': seq, 'ts': ts, 'type': event_type} AS opener, false AS closes
    FROM events
    WHERE step = 1
    UNION ALL
    SELECT order_id, step, ts, event_type,
           CASE WHEN waits THEN opener ELSE {'seq': seq, 'ts': ts, 'type': event_type} END,
           waits AND event_type <> opener.type
    FROM (
        SELECT e.*, w.opener,
               NOT w.closes AND e.ts <= w.opener.ts + CASE w.opener.type WHEN 'create' THEN 900 ELSE 0 END AS waits
        FROM walked w JOIN events e ON e.order_id = w.order_id AND e.step = w.step + 1
    )
), facts AS (
    SELECT opener.seq AS open_seq, order_id,
           min(ts) FILTER (event_type = 'create') AS created, min(ts) FILTER (event_type = 'pay') AS paid
    FROM walked
    GROUP BY ALL
)
SELECT open_seq, order_id,
       CASE WHEN created IS NULL THEN 'pay_without_create' WHEN paid IS NULL THEN 'timeout'
            WHEN paid < created + 900 THEN 'paid' ELSE 'paid_late' END AS status,
       make_timestamp(created * 1000000) AS create_ts, make_timestamp(paid * 1000000) AS pay_ts
FROM facts
