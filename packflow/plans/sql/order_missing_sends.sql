-- uses: registry, device_tier
WITH current_batches AS (
    FROM workspace_status
    QUALIFY status_row = min(status_row) OVER (PARTITION BY area, device_id)
), stranded AS (
    SELECT area, device_id, order_no, count(*) AS unsent_rows
    FROM device_tier
    JOIN current_batches USING (area, device_id, order_no)
    JOIN registry USING (area, device_id)
    ANTI JOIN (FROM work_orders WHERE order_type = 15 AND order_status IN (0, 1))
    USING (area, device_id, order_no)
    WHERE usable AND send_state IN ('new', 'rejected')
    GROUP BY ALL
)
SELECT (SELECT coalesce(max(order_id), 0) FROM work_orders)
           + row_number() OVER (ORDER BY area, device_id) AS order_id,
       area, device_id, order_no, 15 AS order_type, unsent_rows
FROM stranded
