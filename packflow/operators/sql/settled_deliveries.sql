-- Each pending order that has deliveries, with the status that they give it.
-- uses: deliveries, device_tier
WITH owned AS (
    SELECT order_id, file_id, seen_at IS NULL AS is_unseen,
           seen_at IS NOT NULL AND gone_at IS NULL AS is_stuck
    FROM deliveries JOIN exchange_files USING (file_id) JOIN work_orders USING (order_id)
    WHERE order_status = 1
), confirmed AS (
    SELECT order_id, count(*) AS staged_rows
    FROM device_tier JOIN (SELECT DISTINCT order_id, file_id FROM owned WHERE NOT is_stuck)
    USING (file_id)
    WHERE send_state = 'sent' GROUP BY order_id
), counted AS (
    SELECT order_id, count(*) AS deliveries, count(*) FILTER (is_unseen) AS unseen,
           count(*) FILTER (is_stuck) AS stuck
    FROM owned GROUP BY order_id
)
SELECT counted.*, if(stuck > 0, 3, 2) AS order_status, coalesce(staged_rows, 0) AS confirmed_rows,
       if(stuck > 0, format('{} of {} files not consumed within 300 s', stuck, deliveries), '')
           AS memo
FROM counted LEFT JOIN confirmed USING (order_id)
