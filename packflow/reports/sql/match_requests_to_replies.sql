WITH requests AS (
    SELECT *, lead(event_at) OVER (
               PARTITION BY area, device_id, file_key ORDER BY event_at, event_id) AS next_at
    FROM (SELECT DISTINCT * FROM transfer_events WHERE event_kind = 'request')
)
SELECT q.event_id AS request_id, q.area, q.device_id, q.file_key, q.event_at AS requested_at,
       a.event_id AS reply_id, floor(epoch(a.event_at - q.event_at))::BIGINT AS wait_seconds,
       CASE WHEN a.event_id IS NOT NULL THEN 'answered'
            WHEN next_at <= q.event_at + INTERVAL 120 SECOND THEN 'superseded'
            ELSE 'timed_out' END AS outcome
FROM requests q
LEFT JOIN transfer_events a
  ON a.event_kind = 'reply' AND a.area = q.area AND a.device_id = q.device_id
 AND a.file_key = q.file_key AND a.event_at BETWEEN q.event_at AND q.event_at + INTERVAL 120 SECOND
 AND a.event_at < coalesce(next_at, 'infinity')
QUALIFY row_number() OVER (PARTITION BY q.event_id ORDER BY a.event_at, a.event_id) = 1
