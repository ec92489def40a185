-- uses: device_tier, file_lines, timely_answers
WITH clears AS (
    SELECT file_id, area, device_id, saved_at, NULL AS only_of FROM exchange_files
    WHERE direction = 'sent' AND file_name = 'HST0123.TXT'
    UNION
    SELECT file_id, area, device_id, saved_at,
           {'shift': try_cast(regexp_extract(f[5], '^[0-9]{1,9}$') AS INT), 'codes': [f[4], f[10]]}
    FROM file_lines JOIN timely_answers USING (file_id)
    SEMI JOIN (FROM work_orders WHERE order_type = 115) USING (order_id)
    WHERE file_name = 'SFD001.csv' AND NOT failed AND f[1] = 'SFD001' AND f[2] = '3'
), judged AS (
    SELECT i.*, (
        SELECT min(c.saved_at) FROM clears c
        WHERE i.send_state IN ('ok', 'sent') AND c.area = i.area AND c.device_id = i.device_id
          AND c.file_id <> x.file_id AND c.saved_at >= x.saved_at
          AND (only_of IS NULL OR only_of.shift = i.shift_no
               AND only_of.codes[1] = i.product_code AND only_of.codes[2] = i.store_code)
    ) AS cleared_at
    FROM device_tier i LEFT JOIN exchange_files x ON x.file_id = i.file_id
)
SELECT area, device_id, order_no, shift_no, product_code, store_code,
       if(cleared_at IS NULL, send_state, 'new') AS send_state,
       if(cleared_at IS NULL, file_id, NULL) AS file_id,
       cleared_at, cleared_at IS NOT NULL AS changed
FROM judged
