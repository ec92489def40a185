-- uses: servable_orders, csv_instruction_cells
SELECT area, device_id, 'SFD001.csv' AS file_name,
       row_number() OVER (
           file ORDER BY store_seq NULLS LAST, store_code, order_no, shift_no, product_code
       )::INT AS line_no,
       'SFD001,2,' || array_to_string([coalesce(c, '') FOR c IN cells], ',') AS line_text,
       NOT bool_or(regexp_matches(array_to_string(cells, ''), '[,\r\n]')) OVER file AS publishable
FROM csv_instruction_cells
SEMI JOIN (FROM servable_orders WHERE order_type = 15 AND device_family = 'csv')
USING (area, device_id, order_no)
WHERE send_state IN ('new', 'rejected') AND in_masters
WINDOW file AS (PARTITION BY area, device_id)
