-- The last change of each instruction key.
SELECT * FROM instruction_changes
QUALIFY row_number() OVER (
    PARTITION BY area, device_id, order_no, shift_no, product_code, store_code
    ORDER BY changed_at DESC, change_id DESC
) = 1
