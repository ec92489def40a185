-- uses: registry, priorities, order_values
WITH earlier AS (
    SELECT order_id, count(*) AS files FROM exchange_files
    WHERE direction = 'sent' AND NOT ends_with(file_name, '.tmp') GROUP BY order_id
), cleared AS (
    SELECT DISTINCT area, device_id, true AS refill
    FROM work_orders ANTI JOIN earlier USING (order_id)
    WHERE order_type = 115 AND order_status IN (0, 1)
), filled AS (
    SELECT order_id FROM order_values JOIN work_orders USING (order_id)
    LEFT JOIN cleared USING (area, device_id) WHERE due OR refill
)
SELECT order_id, area, device_id, order_type, coalesce(files, 0) AS earlier_files,
       CASE WHEN usable IS NOT TRUE THEN 'bad_device'
            WHEN priority IS NULL THEN 'unroutable'
            WHEN order_type IN (10, 21) THEN 'no_file'
            WHEN files > 0 THEN 'awaiting_answer'
            ELSE 'issued' END AS outcome,
       CASE WHEN outcome = 'bad_device' THEN o.order_status
            WHEN outcome = 'no_file' THEN 2
            WHEN outcome = 'issued' AND priority IN (3, 5, 6) AND order_id NOT IN (FROM filled)
                THEN 2
            ELSE 1 END AS order_status
FROM work_orders o
LEFT JOIN registry USING (area, device_id)
LEFT JOIN priorities USING (order_type)
LEFT JOIN earlier USING (order_id)
WHERE o.order_status IN (0, 1)
