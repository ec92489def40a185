-- What became of the last record of each product and store that a device was sent.
-- uses: file_lines, timely_answers, deliveries
WITH last_records AS (
    SELECT area, device_id, file_id, saved_at, f[2] AS action,
           ends_with(file_name, '.csv') AS is_csv,
           if(file_name IN ('HST0021.TXT', 'SFM001.csv'), 'products', 'stores') AS dataset,
           f[CASE file_name WHEN 'SFM001.csv' THEN 4 WHEN 'SFM002.csv' THEN 3 ELSE 2 END]
               AS record_code
    FROM file_lines
    WHERE direction = 'sent' AND record_code <> '' AND f[1] = if(is_csv, file_name[:6], 'CS')
      AND file_name IN ('HST0021.TXT', 'HST0022.TXT', 'SFM001.csv', 'SFM002.csv')
    QUALIFY row_number() OVER (PARTITION BY area, device_id, dataset, record_code
                               ORDER BY saved_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT area, device_id, dataset, record_code, file_id,
       CASE WHEN is_csv AND failed THEN 'rejected'
            WHEN is_csv AND NOT failed THEN 'ok'
            WHEN NOT is_csv AND file_id IN (
                SELECT file_id FROM deliveries WHERE seen_at IS NULL OR gone_at IS NOT NULL
            ) THEN 'ok'
            ELSE 'sent' END AS send_state
FROM last_records r LEFT JOIN timely_answers USING (file_id)
WHERE NOT if(is_csv, action = '3', EXISTS (
    FROM exchange_files c
    WHERE c.direction = 'sent' AND c.area = r.area AND c.device_id = r.device_id
      AND c.file_name = if(dataset = 'products', 'HST0121.TXT', 'HST0122.TXT')
      AND c.saved_at >= r.saved_at))
