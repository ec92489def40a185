-- Each batch's first start, and its first end from then on.
SELECT *,
       (SELECT min(created_at) FROM work_orders e
        WHERE e.order_type = 21 AND e.created_at >= b.opened_at
          AND e.area = b.area AND e.device_id = b.device_id AND e.order_no = b.order_no) AS ended_at
FROM (
    SELECT area, device_id, order_no, min(created_at) AS opened_at
    FROM work_orders WHERE order_type = 10 AND order_no IS NOT NULL GROUP BY ALL
) b
