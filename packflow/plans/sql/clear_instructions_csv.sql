-- uses: servable_orders, csv_instruction_cells
WITH records AS (
    SELECT *,
           [regexp_replace(coalesce(c, ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
            FOR c IN cells] AS trimmed
    FROM csv_instruction_cells
    SEMI JOIN (FROM servable_orders WHERE order_type = 115 AND device_family = 'csv')
    USING (area, device_id)
    WHERE send_state IN ('ok', 'sent')
)
SELECT area, device_id, 'SFD001.csv' AS file_name,
       row_number() OVER (file
           ORDER BY order_no, shift_no, product_code, store_code)::INT AS line_no,
       'SFD001,3,' || array_to_string(trimmed, ',') AS line_text,
       NOT bool_or(regexp_matches(array_to_string(trimmed, ''), '[,\r\n]')) OVER file AS publishable
FROM records
WINDOW file AS (PARTITION BY area, device_id)
