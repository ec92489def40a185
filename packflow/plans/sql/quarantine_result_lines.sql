-- uses: csv_data_lines
SELECT pull_id, NULL::BIGINT AS file_id, line_no, area, device_id,
       CASE WHEN raw_line = '' THEN 'empty' WHEN length(raw_line) < 128 THEN 'short'
            ELSE 'same_file' END AS reason,
       length(raw_line)::INT AS measured, raw_line AS line_text
FROM result_lines
QUALIFY min(length(raw_line)) OVER (PARTITION BY pull_id) < 128
UNION ALL
SELECT NULL, file_id, line_no, area, device_id, if(len(f) > 36, 'too_wide', 'same_file'),
       len(f)::INT, line_text
FROM csv_data_lines WHERE broken
