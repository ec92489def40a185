-- uses: current_instructions, all_pulls, all_results
WITH orders AS (
    SELECT area, device_id, order_no, count(*) AS order_count,
           count(*) FILTER (order_status IN (0, 1)) AS open_orders,
           count(*) FILTER (order_status = 3) AS failed_orders
    FROM work_orders WHERE order_no IS NOT NULL GROUP BY ALL
), planned AS (
    SELECT area, device_id, order_no, sum(qty) AS qty FROM current_instructions GROUP BY ALL
), pulled AS (
    SELECT area, device_id, order_no, count(*) AS files, count(*) FILTER (broken) AS bad_files
    FROM all_pulls GROUP BY ALL
), packed AS (
    SELECT area, device_id, order_no, count(*) AS results, sum(actual_qty) AS packs,
           sum(actual_amount) AS takings
    FROM all_results GROUP BY ALL
)
SELECT orders.*, coalesce(qty, 0)::BIGINT AS planned_packs, coalesce(files, 0) AS pulls,
       coalesce(bad_files, 0) AS broken_pulls, coalesce(results, 0) AS records,
       coalesce(packs, 0)::BIGINT AS packed_packs, coalesce(takings, 0)::BIGINT AS amount,
       open_orders + failed_orders = 0 AND pulls > broken_pulls AS ready_to_close
FROM orders
LEFT JOIN planned USING (area, device_id, order_no)
LEFT JOIN pulled USING (area, device_id, order_no)
LEFT JOIN packed USING (area, device_id, order_no)
