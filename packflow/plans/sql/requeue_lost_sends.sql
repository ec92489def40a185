-- uses: deliveries, device_tier
WITH sends AS (
    SELECT x.*, order_status, coalesce(waiting, 0) AS waiting
    FROM (
        SELECT *, lead(file_id) OVER named AS replaced_by, lead(saved_at) OVER named AS replaced_at
        FROM exchange_files WHERE direction = 'sent' AND NOT ends_with(file_name, '.tmp')
        WINDOW named AS (PARTITION BY area, device_id, file_name ORDER BY saved_at, file_id)
    ) x
    LEFT JOIN work_orders USING (order_id)
    LEFT JOIN (SELECT file_id, count(*) AS waiting FROM device_tier
               WHERE send_state = 'sent' GROUP BY file_id) USING (file_id)
    WHERE waiting > 0 OR (order_status = 1 AND order_type BETWEEN 11 AND 15)
)
SELECT file_id, area, device_id, file_name, order_id, replaced_by,
       CASE WHEN replaced_by IS NOT NULL THEN 'overwritten'
            WHEN saved_at < TIMESTAMP '2024-03-03 23:55:00' THEN 'stuck'
            ELSE 'in_flight' END AS finding,
       if(finding = 'in_flight', 0, waiting) AS requeued_rows,
       finding <> 'in_flight' AND order_status IS NOT NULL AND (order_status = 1 OR waiting > 0)
           AS reordered
FROM sends s
WHERE NOT if(ends_with(file_name, '.csv'),
    EXISTS (FROM exchange_files a
            WHERE a.direction = 'received' AND a.order_id = s.order_id AND a.saved_at >= s.saved_at
              AND a.file_name = 'R' || s.file_name[2:-5] || '_ANS.csv'
              AND s.file_name ^@ 'S' AND s.file_name <> 'SFD002.csv'),
    EXISTS (FROM deliveries d
            WHERE d.file_id = s.file_id AND (seen_at IS NULL OR gone_at IS NOT NULL)
              AND (s.replaced_at < coalesce(gone_at, sent_at + INTERVAL 30 SECOND)) IS NOT TRUE))
