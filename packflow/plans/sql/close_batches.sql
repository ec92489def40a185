WITH closed AS (
    SELECT area, device_id, count(*) AS orders_closed, count(DISTINCT order_no) AS batches_closed
    FROM work_orders WHERE order_status = 1 AND order_type = 21 GROUP BY ALL
), files AS (
    SELECT *, saved_at <= TIMESTAMP '2024-03-01' AS expired FROM exchange_files
)
SELECT area, device_id, orders_closed, batches_closed,
       count(*) FILTER (expired AND direction = 'sent') AS expired_sent,
       count(*) FILTER (expired AND direction <> 'sent') AS expired_received,
       coalesce(sum(strlen(file_text)) FILTER (expired), 0)::BIGINT AS freed_bytes,
       count(*) FILTER (NOT expired) AS kept_files,
       min(saved_at) FILTER (NOT expired) AS oldest_kept_at
FROM closed LEFT JOIN files USING (area, device_id)
GROUP BY ALL
