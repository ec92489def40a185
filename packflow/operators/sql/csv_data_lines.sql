-- uses: file_lines
SELECT *, bool_or(len(f) > 36) OVER (PARTITION BY file_id) AS broken
FROM file_lines
WHERE direction = 'received' AND file_name = 'RFD100.csv' AND line_no > 1 AND line_text <> ''
