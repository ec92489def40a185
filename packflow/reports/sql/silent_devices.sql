WITH events AS (
    SELECT *, event_kind IN ('request', 'sent') AS is_call,
           max(event_at) FILTER (event_kind IN ('reply', 'marker_seen', 'marker_gone'))
               OVER (PARTITION BY area, device_id) AS heard_at
    FROM (SELECT DISTINCT * FROM transfer_events WHERE event_at <= TIMESTAMP '2024-03-04')
), known AS (
    SELECT area, device_id, count(listed) > 0 AS registered,
           max(event_at) FILTER (is_call) AS last_called_at, max(heard_at) AS last_heard_at,
           count(*) FILTER (is_call
               AND (heard_at IS NULL OR event_at > heard_at)) AS unanswered_calls
    FROM (SELECT DISTINCT area, device_id, true AS listed FROM devices)
    FULL JOIN events USING (area, device_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN last_called_at IS NULL AND last_heard_at IS NULL THEN 'idle'
               WHEN unanswered_calls > 0 THEN 'silent'
               WHEN last_heard_at <= TIMESTAMP '2024-03-01' THEN 'quiet'
               ELSE 'active' END AS health
FROM known
