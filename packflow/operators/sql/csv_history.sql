-- The data lines of unbroken CSV pulls, once per device, text and occurrence.
-- uses: csv_data_lines
SELECT *
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_text
        ORDER BY line_no)::INT AS occurrence
    FROM csv_data_lines WHERE NOT broken
)
QUALIFY row_number() OVER (
    PARTITION BY area, device_id, line_text, occurrence ORDER BY saved_at, file_id
) = 1
