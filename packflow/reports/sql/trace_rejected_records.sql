-- uses: ack_rows
WITH errors AS (
    SELECT r.file_id, line_no, r.area, r.device_id, error_code, row_class, s.file_id
        AS sent_file_id,
           try_cast(regexp_extract(f[3], '^[0-9]{1,9}$') AS INT) AS source_line
    FROM ack_rows r
    LEFT JOIN exchange_files s
      ON s.direction = 'sent' AND s.area = r.area AND s.device_id = r.device_id
     AND s.file_name = 'S' || f[1][2:] || '.csv' AND s.saved_at <= r.saved_at
    WHERE f[2] = '9'
    QUALIFY row_number() OVER (
        PARTITION BY r.file_id, line_no ORDER BY s.saved_at DESC, s.file_id DESC) = 1
)
SELECT errors.*, nullif(l.line_text, '') AS sent_line
FROM errors LEFT JOIN file_lines l ON l.file_id = sent_file_id AND l.line_no = source_line
