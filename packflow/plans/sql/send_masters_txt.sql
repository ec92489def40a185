-- uses: servable_orders, device_tier
WITH needed AS (
    SELECT area, device_id, order_type, product_code, store_code
    FROM device_tier JOIN servable_orders USING (area, device_id, order_no)
    WHERE device_family <> 'csv'
), records AS (
    SELECT area, device_id, 'HST0021.TXT' AS file_name, product_code AS code,
           concat('CS,', product_code, ',', pricing_mode, ',', unit_price, ',', product_name,
               ',') AS line,
           concat(product_code, pricing_mode, product_name) AS texts
    FROM needed JOIN products USING (product_code) WHERE order_type = 11
    UNION
    SELECT area, device_id, 'HST0022.TXT', store_code,
           concat('CS,', store_code, ',', store_seq, ',', store_name, ','),
           concat(store_code, store_name)
    FROM needed JOIN stores USING (store_code) WHERE order_type = 12
)
SELECT area, device_id, file_name, count(*) AS records,
       sum(strlen(line) + 1)::BIGINT AS byte_count,
       sha256(string_agg(line || chr(10), '' ORDER BY code)) AS sha256,
       NOT bool_or(regexp_matches(texts, '[,\r\n]')) AS publishable
FROM records GROUP BY ALL
