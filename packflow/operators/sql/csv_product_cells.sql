-- Each product as the fields of an SFM001 record from the third on, without the label.
SELECT *,
       ['4', product_code, nominal_weight::VARCHAR]
       || string_split('7,0,0,1,08,14,1,3,1,4,,,,0,6,1,0,0,0,0,0,1,2,1,,1,1', ',')
       || [shelf_days::VARCHAR, '1', '0000', shelf_days::VARCHAR]
       || string_split('2,,1,1,2,1,,1,1', ',')
       || [shelf_days::VARCHAR, '1', '1200', shelf_days::VARCHAR]
       || ['2', '', '2', '1', '2', '20', product_code, '1', '', '', '0', '0', '0', '', pricing_mode,
           if(pricing_mode = '0', unit_price, 0)::VARCHAR,
           if(pricing_mode = '1', unit_price, 0)::VARCHAR]
       || string_split('0,2,0,0,0,0,0,0,,,,0,,,,,,', ',') AS cells
FROM products
