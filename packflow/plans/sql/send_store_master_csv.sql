-- uses: servable_orders, device_tier, csv_store_cells
WITH needed AS (
    SELECT DISTINCT area, device_id, store_code
    FROM device_tier JOIN servable_orders USING (area, device_id, order_no)
    WHERE order_type = 12 AND device_family = 'csv'
)
SELECT area, device_id, 'SFM002.csv' AS file_name,
       row_number() OVER (file ORDER BY store_seq NULLS LAST, store_code)::INT AS line_no,
       'SFM002,2,' || array_to_string([coalesce(c, '') FOR c IN cells], ',') AS line_text,
       NOT bool_or(regexp_matches(array_to_string(cells, ''), '[,\r\n]')) OVER file AS publishable
FROM needed JOIN csv_store_cells USING (store_code)
WINDOW file AS (PARTITION BY area, device_id)
