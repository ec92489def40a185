-- uses: device_tier, counted_acks
SELECT i.area, i.device_id, i.order_no, shift_no, product_code, store_code, i.file_id,
       CASE WHEN a.failed THEN 'rejected' WHEN NOT a.failed THEN 'ok' ELSE send_state END
           AS send_state,
       a.failed IS NOT NULL AS changed
FROM device_tier i
LEFT JOIN exchange_files x
  ON x.file_id = if(i.send_state = 'sent', i.file_id, NULL)
 AND x.direction = 'sent' AND x.file_name = 'SFD001.csv'
LEFT JOIN counted_acks a ON a.order_id = x.order_id AND a.file_name = 'RFD001_ANS.csv'
