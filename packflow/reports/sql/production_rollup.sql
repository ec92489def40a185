-- uses: txt_results
SELECT bit_count(grouping(process_date, shift_no, machine_no, product_code))::INT AS total_level,
       process_date, shift_no, area, device_id, machine_no, product_code, count(*) AS records,
       coalesce(sum(actual_qty), 0)::BIGINT AS packs,
       coalesce(sum(actual_weight), 0)::BIGINT AS weight,
       coalesce(sum(actual_amount), 0)::BIGINT AS amount,
       coalesce(sum(seconds), 0)::BIGINT AS labelling_seconds,
       count(DISTINCT store_code) AS store_count
FROM txt_results
GROUP BY ROLLUP (process_date, shift_no, (area, device_id, machine_no), product_code)
