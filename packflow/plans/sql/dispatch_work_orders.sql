-- uses: registry, priorities
WITH tasks AS (
    SELECT min(order_id) AS task_id, area, device_id, order_no, order_type,
           list_sort(list(DISTINCT guid)) AS guids, false AS manual
    FROM work_orders WHERE order_status = 1 AND guid IS NOT NULL
    GROUP BY area, device_id, order_no, order_type
    UNION ALL
    SELECT order_id, area, device_id,
           coalesce((SELECT s.order_no FROM workspace_status s
                     WHERE s.area = o.area AND s.device_id = o.device_id
                     ORDER BY status_row LIMIT 1), ''),
           order_type, [], true
    FROM work_orders o WHERE order_status = 1 AND guid IS NULL
), passes AS (
    SELECT *, row_number() OVER (
               PARTITION BY area, device_id, priority ORDER BY manual, task_id)::INT AS pass_no
    FROM tasks JOIN priorities USING (order_type)
), steps AS (
    SELECT task_id, priority, pass_no,
           row_number() OVER (PARTITION BY area, device_id
               ORDER BY pass_no, priority)::INT AS step_no
    FROM passes
)
SELECT task_id, area, device_id, order_no, order_type, guids, priority, pass_no, step_no,
       CASE WHEN usable IS NULL THEN 'unknown_device'
            WHEN NOT usable THEN 'unusable_device'
            WHEN priority IS NULL THEN 'unroutable' END AS problem
FROM tasks LEFT JOIN steps USING (task_id) LEFT JOIN registry USING (area, device_id)
