-- uses: all_results
SELECT source, pull_id, file_id, line_no, area, device_id, order_no, loaded_at, shift_no,
       product_code, machine_no, store_code, process_date, pricing_mode, unit_price, actual_qty,
       actual_weight, actual_amount, started_at, ended_at, unit_cost, expiry_date
FROM all_results
