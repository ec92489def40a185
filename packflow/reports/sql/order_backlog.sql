WITH requests AS (
    SELECT area, device_id, guid, min(created_at) AS made_at,
           epoch(TIMESTAMP '2024-03-04' - made_at) / 3600 AS hours_old
    FROM work_orders WHERE order_status = 1 AND created_at <= TIMESTAMP '2024-03-04'
    GROUP BY area, device_id, order_type, guid, if(guid IS NULL, order_id, NULL)
)
SELECT area, device_id, count(*) AS pending, count(*) FILTER (guid IS NULL) AS manual,
       count(*) FILTER (hours_old < 1) AS under_1h,
       count(*) FILTER (hours_old >= 1 AND hours_old < 24) AS under_1d,
       count(*) FILTER (hours_old >= 24 AND hours_old < 72) AS under_3d,
       count(*) FILTER (hours_old >= 72) AS older,
       min(made_at) AS oldest_at
FROM requests GROUP BY ALL
