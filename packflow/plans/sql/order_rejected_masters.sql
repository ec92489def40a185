-- uses: master_send_states, registry
WITH rejected AS (
    SELECT s.area, s.device_id, if(dataset = 'products', 11, 12) AS order_type, order_no,
           list(record_code ORDER BY record_code) AS record_codes
    FROM master_send_states s JOIN exchange_files USING (file_id)
    WHERE send_state = 'rejected' GROUP BY ALL
), unsent AS (
    FROM work_orders
    ANTI JOIN (FROM exchange_files WHERE direction = 'sent' AND NOT ends_with(file_name, '.tmp'))
    USING (order_id)
    WHERE order_status IN (0, 1)
), decided AS (
    SELECT r.*, min(order_id) AS open_order_id,
           CASE WHEN usable IS NOT TRUE THEN 'bad_device'
                WHEN min(order_id) IS NOT NULL THEN 'already_ordered' ELSE 'ordered' END AS decision
    FROM rejected r
    LEFT JOIN registry USING (area, device_id)
    LEFT JOIN unsent o ON o.area = r.area AND o.device_id = r.device_id
     AND o.order_type = r.order_type AND o.order_no IS NOT DISTINCT FROM r.order_no
    GROUP BY r.area, r.device_id, r.order_type, r.order_no, record_codes, usable
)
SELECT *, if(decision = 'ordered',
             (SELECT coalesce(max(order_id), 0) FROM work_orders) + row_number() OVER (
                 PARTITION BY decision ORDER BY area, device_id, order_type, order_no),
             NULL) AS new_order_id
FROM decided
