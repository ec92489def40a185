-- uses: txt_results
SELECT pull_id, line_no, area, device_id, order_no, shift_no, product_code, store_code, started_at,
       change_id, r.unit_price AS label_price, c.unit_price::BIGINT AS instructed_price,
       actual_qty AS packs
FROM txt_results r
JOIN instruction_changes c USING (area, device_id, order_no, shift_no, product_code, store_code)
WHERE changed_at <= started_at
QUALIFY row_number() OVER (PARTITION BY pull_id, line_no
    ORDER BY changed_at DESC, change_id DESC) = 1
    AND action_code <> 3 AND r.unit_price <> c.unit_price
