-- uses: servable_orders, device_tier
WITH batches AS (
    SELECT DISTINCT area, device_id, order_no, device_version FROM servable_orders
    WHERE order_type = 15 AND device_family <> 'csv'
)
SELECT area, device_id, if(device_version = 1, 'HST0023.TXT', 'HST0025.TXT') AS file_name,
       row_number() OVER (file
           ORDER BY order_no, shift_no, product_code, store_code)::INT AS line_no,
       concat('CS,', shift_no, ',', product_code, ',', store_code, ',', i.unit_price, ',',
           unit_cost,
              ',', special_price, ',', qty, ',DD,DDDD,DDDD,', pricing_mode, ',0,0,,0,03,20',
              product_code, '0000,', strftime(process_date, '%Y%m%d'), ',', shelf_days,
              ',0,,,0,,,,,,,') AS line_text,
       NOT bool_or(regexp_matches(concat(product_code, store_code, pricing_mode), '[,\r\n]'))
           OVER file AS publishable
FROM device_tier i JOIN batches USING (area, device_id, order_no) JOIN products USING (product_code)
WHERE send_state IN ('new', 'rejected')
WINDOW file AS (PARTITION BY area, device_id)
