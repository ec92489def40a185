WITH finished AS (
    SELECT *, count(*) FILTER (order_status = 2) OVER history AS successes,
           lead(created_at) OVER history AS next_at
    FROM work_orders WHERE order_status IN (2, 3)
    WINDOW history AS (PARTITION BY area, device_id ORDER BY created_at, order_id)
)
SELECT first(order_id ORDER BY created_at, order_id) AS first_order_id, area, device_id,
       count(*) AS failures, min(created_at) AS first_failed_at, max(created_at) AS last_failed_at,
       first(memo ORDER BY created_at, order_id) AS first_memo,
       last(next_at ORDER BY created_at, order_id) AS recovered_at,
       floor(epoch(recovered_at - first_failed_at))::BIGINT AS recovery_seconds
FROM finished WHERE order_status = 3
GROUP BY area, device_id, successes
