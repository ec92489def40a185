-- uses: txt_results
WITH changes AS (
    SELECT *, lag(action_code) OVER (
               PARTITION BY area, device_id, order_no, shift_no, product_code, store_code
               ORDER BY changed_at, change_id) AS previous_action
    FROM (SELECT DISTINCT * FROM instruction_changes)
), faults AS (
    SELECT change_id, '400040' AS fault_code
    FROM changes JOIN txt_results
        USING (area, device_id, order_no, shift_no, product_code, store_code)
    WHERE action_code IN (2, 3) AND started_at <= changed_at
    UNION
    SELECT change_id, '500030' FROM changes WHERE action_code = 3
        AND coalesce(previous_action, 3) = 3
    UNION
    SELECT change_id, '500050' FROM changes WHERE action_code = 1 AND previous_action <> 3
    UNION
    SELECT change_id, '500060' FROM changes
    WHERE product_code NOT IN (SELECT product_code FROM products)
       OR store_code NOT IN (SELECT store_code FROM stores)
)
SELECT change_id, fault_code, area, device_id, order_no, shift_no, product_code, store_code,
       action_code
FROM faults JOIN changes USING (change_id)
