SELECT order_id, area, device_id, order_no, order_type, guid, created_at
FROM work_orders WHERE order_status = 1 AND order_type BETWEEN 11 AND 15
