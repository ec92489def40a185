-- One row per pull of either format.
-- uses: csv_data_lines
SELECT 'txt' AS source, area, device_id, max(order_id) AS order_id, max(order_no) AS order_no,
       count(*) AS data_lines, min(length(raw_line)) < 128 AS broken, min(loaded_at) AS loaded_at
FROM result_lines GROUP BY pull_id, area, device_id
UNION ALL
SELECT 'csv', x.area, x.device_id, x.order_id, x.order_no,
       count(l.line_no), coalesce(bool_or(l.broken), false), min(x.saved_at)
FROM exchange_files x LEFT JOIN csv_data_lines l USING (file_id)
WHERE x.direction = 'received' AND x.file_name = 'RFD100.csv'
GROUP BY x.file_id, x.area, x.device_id, x.order_id, x.order_no
