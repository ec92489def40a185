-- uses: registry
SELECT order_id, o.area, o.device_id, device_family, device_version,
       if(device_family = 'smd',
          (SELECT d.address FROM devices d WHERE d.area = o.area AND d.device_family = 'smd'
           ORDER BY d.device_row LIMIT 1),
          r.address) AS address,
       coalesce((SELECT s.order_no FROM workspace_status s
                 WHERE s.device_id = o.device_id AND (s.area = o.area OR r.device_family = 'smd')
                 ORDER BY status_row LIMIT 1), '') AS current_batch,
       CASE WHEN device_family IS NULL THEN 'unknown_device'
            WHEN coalesce(device_version, 0) NOT IN (1, 2) THEN 'bad_version' END AS problem
FROM work_orders o LEFT JOIN registry r USING (area, device_id)
