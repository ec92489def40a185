-- The device tier after the changes of ordered batches have been merged into it.
-- uses: registry, latest_changes, device_tier
WITH changes AS (
    SELECT * FROM latest_changes
    SEMI JOIN (
        SELECT area, device_id, order_no FROM work_orders JOIN registry USING (area, device_id)
        WHERE order_status IN (0, 1) AND usable AND device_family <> 'smd'
    ) USING (area, device_id, order_no)
), fresh AS (
    SELECT * EXCLUDE (change_id, action_code, changed_at) FROM changes WHERE action_code <> 3
    EXCEPT
    SELECT * EXCLUDE (send_state, file_id) FROM device_tier
)
SELECT fresh.*, 'new' AS send_state, NULL::BIGINT AS file_id,
       if(stored.area IS NULL, 'inserted', 'updated') AS effect
FROM fresh
LEFT JOIN device_tier stored USING (area, device_id, order_no, shift_no, product_code, store_code)
UNION ALL
SELECT *, 'kept' FROM device_tier
ANTI JOIN (FROM fresh UNION ALL BY NAME FROM changes WHERE action_code = 3)
USING (area, device_id, order_no, shift_no, product_code, store_code)
