-- uses: latest_changes, device_tier
WITH batches AS (
    SELECT area, device_id, order_no FROM work_orders WHERE order_status IN (0, 1)
), changes AS (
    SELECT * FROM latest_changes SEMI JOIN batches USING (area, device_id, order_no)
), downstream AS (
    SELECT * EXCLUDE (tier, send_state, file_id) FROM staged_instructions WHERE tier = 'downstream'
), carried AS (
    SELECT * EXCLUDE (change_id, action_code, changed_at) FROM changes WHERE action_code <> 3
    UNION ALL
    SELECT * EXCLUDE (send_state, file_id) FROM device_tier
    SEMI JOIN batches USING (area, device_id, order_no)
    ANTI JOIN changes USING (area, device_id, order_no, shift_no, product_code, store_code)
), fresh AS (
    FROM carried EXCEPT FROM downstream
)
SELECT fresh.*, if(stored.area IS NULL, 'inserted', 'updated') AS effect
FROM fresh
LEFT JOIN downstream stored USING (area, device_id, order_no, shift_no, product_code, store_code)
UNION ALL
SELECT *, 'kept' FROM downstream
ANTI JOIN (FROM fresh UNION ALL BY NAME FROM changes WHERE action_code = 3)
USING (area, device_id, order_no, shift_no, product_code, store_code)
