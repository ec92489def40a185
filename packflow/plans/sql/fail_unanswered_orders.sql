WITH events AS (
    SELECT DISTINCT * FROM transfer_events WHERE event_at <= TIMESTAMP '2024-03-04'
), requests AS (
    SELECT *, lead(event_at) OVER (
               PARTITION BY area, device_id, file_key ORDER BY event_at, event_id) AS next_at
    FROM events WHERE event_kind = 'request'
), last_requests AS (
    SELECT r.*, order_id, event_at + INTERVAL 120 SECOND AS deadline
    FROM requests r JOIN exchange_files USING (file_id) JOIN work_orders USING (order_id)
    WHERE order_status = 1
    QUALIFY row_number() OVER (
        PARTITION BY order_id, file_key ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT order_id, count(*) AS unanswered_files, max(event_at) AS last_requested_at,
       3 AS order_status, 'no reply to ' || min(file_key) || ' within 120 s' AS memo
FROM last_requests q
WHERE deadline < TIMESTAMP '2024-03-04'
  AND NOT EXISTS (SELECT 1 FROM events a
                  WHERE a.event_kind = 'reply' AND a.area = q.area AND a.device_id = q.device_id
                    AND a.file_key = q.file_key AND a.event_at BETWEEN q.event_at AND q.deadline
                    AND (a.event_at < q.next_at) IS NOT FALSE)
GROUP BY order_id
