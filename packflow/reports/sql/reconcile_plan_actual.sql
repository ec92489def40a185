-- uses: current_instructions, all_results
WITH packed AS (
    SELECT area, device_id, order_no, shift_no, product_code, store_code,
           sum(actual_qty) AS packs, count(*) AS results
    FROM all_results GROUP BY ALL
)
SELECT area, device_id, order_no, shift_no, product_code, store_code,
       if(change_id IS NULL, NULL, coalesce(qty, 0))::BIGINT AS planned_qty,
       coalesce(packs, 0)::BIGINT AS packed_qty, coalesce(results, 0) AS records,
       CASE WHEN change_id IS NULL THEN 'unplanned' WHEN results IS NULL THEN 'unstarted'
            WHEN packed_qty = planned_qty THEN 'met' WHEN packed_qty < planned_qty THEN 'short'
            ELSE 'over' END AS outcome
FROM current_instructions
FULL JOIN packed USING (area, device_id, order_no, shift_no, product_code, store_code)
