-- uses: file_lines
WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (
               PARTITION BY area, device_id, order_no
                   ORDER BY saved_at, file_id) AS previous_file_id
    FROM exchange_files
    WHERE direction = 'sent' AND file_name IN ('HST0023.TXT', 'HST0025.TXT')
        AND order_no IS NOT NULL
    QUALIFY previous_file_id IS NOT NULL
), records AS (
    SELECT file_id AS holder, f[2] AS shift_text, f[3] AS product_code, f[4] AS store_code,
           last(line_text ORDER BY line_no) AS line_text
    FROM file_lines WHERE f[1] = 'CS' AND len(f) >= 4 GROUP BY ALL
), compared AS (
    SELECT file_id, shift_text, product_code, store_code, previous_file_id,
           max(line_text) FILTER (holder = previous_file_id) AS old_line,
           max(line_text) FILTER (holder = file_id) AS new_line
    FROM (SELECT *, unnest([file_id, previous_file_id]) AS holder FROM pairs)
    JOIN records USING (holder)
    GROUP BY ALL
)
SELECT * EXCLUDE (old_line, new_line),
       CASE WHEN old_line IS NULL THEN 'added' WHEN new_line IS NULL THEN 'removed'
            WHEN old_line = new_line THEN 'unchanged' ELSE 'changed' END AS change_kind,
       old_line, new_line
FROM compared
