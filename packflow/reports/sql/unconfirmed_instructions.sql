-- uses: current_instructions, device_tier
SELECT * FROM (
    SELECT area, device_id, order_no, shift_no, product_code, store_code, change_id, c.qty,
           CASE WHEN s.area IS NULL THEN 'not_staged'
                WHEN (c.run_no, c.process_date, c.qty, c.unit_price,
                    c.special_price) IS DISTINCT FROM
                     (s.run_no, s.process_date, s.qty, s.unit_price, s.special_price)
                    THEN 'content_changed'
                WHEN send_state = 'rejected' THEN 'rejected'
                WHEN send_state = 'sent' THEN 'awaiting_answer'
                WHEN send_state IS DISTINCT FROM 'ok' THEN 'not_sent' END AS reason
    FROM current_instructions c
    LEFT JOIN device_tier s USING (area, device_id, order_no, shift_no, product_code, store_code)
) WHERE reason IS NOT NULL
