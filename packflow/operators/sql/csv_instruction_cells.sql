-- Each staged row as the fields of an SFD001 record from the third on.
-- uses: device_tier
SELECT i.*, s.store_seq, p.product_code IS NOT NULL AND s.store_code IS NOT NULL AS in_masters,
       ['4', i.product_code, printf('%02d', shift_no), run_no::VARCHAR, i.product_code,
        strftime(process_date + 1, '%Y%m%d'), strftime(process_date, '%Y%m%d'), i.store_code, '1',
        store_seq::VARCHAR, '1', '1', pricing_mode, qty::VARCHAR,
        if(pricing_mode = '0', i.unit_price, 0)::VARCHAR,
        if(pricing_mode = '1', i.unit_price, 0)::VARCHAR,
        '0', '0', '0', '0', '0', '1', '2', '20', i.product_code, '1'] AS cells
FROM device_tier i
LEFT JOIN products p ON p.product_code = i.product_code
LEFT JOIN stores s ON s.store_code = i.store_code
