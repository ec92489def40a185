-- uses: servable_orders, device_tier, csv_product_cells
WITH needed AS (
    SELECT DISTINCT area, device_id, product_code
    FROM device_tier JOIN servable_orders USING (area, device_id, order_no)
    WHERE order_type = 11 AND device_family = 'csv'
), labelled AS (
    SELECT product_code,
           cells || [concat(product_name, '＞產地：', o.label_text, '＞保存條件：', s.label_text)] AS cells
    FROM csv_product_cells
    LEFT JOIN label_texts o ON o.text_kind = 'origin' AND o.text_code = origin_code
    LEFT JOIN label_texts s ON s.text_kind = 'storage' AND s.text_code = storage_code
)
SELECT area, device_id, 'SFM001.csv' AS file_name,
       row_number() OVER (file ORDER BY product_code)::INT AS line_no,
       'SFM001,2,' || array_to_string([coalesce(c, '') FOR c IN cells], ',') AS line_text,
       NOT bool_or(regexp_matches(array_to_string(cells, ''), '[,\r\n]')) OVER file AS publishable
FROM needed JOIN labelled USING (product_code)
WINDOW file AS (PARTITION BY area, device_id)
