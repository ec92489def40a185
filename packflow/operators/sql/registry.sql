-- Each device's first registration.
SELECT *,
       coalesce(device_family IN ('txt', 'smd', 'csv')
           AND device_version IN (1, 2), false) AS usable
FROM devices
QUALIFY row_number() OVER (PARTITION BY area, device_id ORDER BY device_row) = 1
