-- uses: file_lines
WITH datasets (dataset, file_name, clear_name) AS (VALUES
    ('products', 'HST0021.TXT', 'HST0121.TXT'), ('stores', 'HST0022.TXT', 'HST0122.TXT'),
    ('additives', 'HST0029.TXT', 'HST0129.TXT'), ('shifts', 'HST0033.TXT', 'HST0133.TXT'),
    ('instructions', 'HST0023.TXT', 'HST0123.TXT'), ('instructions', 'HST0025.TXT', 'HST0123.TXT')
), clears AS (
    SELECT area, device_id, file_name AS clear_name, max(saved_at) AS last_cleared_at
    FROM exchange_files WHERE direction = 'sent' GROUP BY ALL
)
SELECT file_id, line_no, area, device_id, dataset, line_text, last_cleared_at
FROM file_lines JOIN datasets USING (file_name) LEFT JOIN clears USING (area, device_id, clear_name)
WHERE direction = 'sent' AND f[1] = 'CS' AND (saved_at <= last_cleared_at) IS NOT TRUE
