SELECT order_id, strftime(created_at, '%Y%m%d') AS log_day,
       concat(strftime(created_at, '%H:%M:%S'), '^', area, '^', device_id,
              '^order_', order_type, '^', memo) AS log_line
FROM work_orders WHERE order_status IN (2, 3)
