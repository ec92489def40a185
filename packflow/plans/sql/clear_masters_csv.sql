-- uses: servable_orders, device_tier, csv_product_cells, csv_store_cells
WITH orders AS (
    SELECT DISTINCT area, device_id, order_type FROM servable_orders WHERE device_family = 'csv'
), held AS (
    SELECT area, device_id, 'SFM001' AS file_key, product_code AS code, '' AS text_kind,
           cells || [product_name] AS cells
    FROM orders JOIN device_tier USING (area, device_id) JOIN csv_product_cells USING (product_code)
    WHERE order_type = 111
    UNION
    SELECT area, device_id, 'SFM002', store_code, '', cells
    FROM orders JOIN device_tier USING (area, device_id) JOIN csv_store_cells USING (store_code)
    WHERE order_type = 112
    UNION
    SELECT area, device_id, if(order_type = 113, 'SFM005', 'SFM007'), text_code::VARCHAR, text_kind,
           [text_code::VARCHAR] || if(order_type = 113, [], ['1']) || [label_text]
    FROM orders JOIN label_texts
      ON order_type = CASE text_kind WHEN 'origin' THEN 113 WHEN 'additive' THEN 113
                                     WHEN 'shift' THEN 114 END
), records AS (
    SELECT *,
           [regexp_replace(coalesce(c, ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
            FOR c IN cells] AS trimmed
    FROM held
)
SELECT area, device_id, file_key || '.csv' AS file_name,
       row_number() OVER (file ORDER BY code, text_kind)::INT AS line_no,
       file_key || ',3,' || array_to_string(trimmed, ',') AS line_text,
       NOT bool_or(regexp_matches(array_to_string(trimmed, ''), '[,\r\n]')) OVER file AS publishable
FROM records
WINDOW file AS (PARTITION BY area, device_id, file_key)
