-- Pending orders on usable devices.
-- uses: registry
SELECT o.*, r.device_family, r.device_version
FROM work_orders o JOIN registry r USING (area, device_id)
WHERE o.order_status = 1 AND r.usable
