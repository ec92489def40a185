-- uses: current_instructions, all_results
WITH order_lines AS (
    SELECT change_id, store_code, i.process_date + 1 AS delivery_date, qty,
           coalesce(sum(actual_qty), 0) AS packed
    FROM current_instructions i
    LEFT JOIN all_results USING (area, device_id, order_no, shift_no, product_code, store_code)
    WHERE qty > 0 AND i.process_date IS NOT NULL
    GROUP BY ALL
)
SELECT store_code, delivery_date, route_code, count(*) AS order_lines,
       count(*) FILTER (packed < qty) AS short_lines, sum(qty)::BIGINT AS ordered_qty,
       sum(least(qty, packed))::BIGINT AS filled_qty, filled_qty / ordered_qty AS fill_rate
FROM order_lines LEFT JOIN stores USING (store_code)
GROUP BY store_code, delivery_date, route_code
