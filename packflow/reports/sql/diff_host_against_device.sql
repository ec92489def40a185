-- uses: file_lines, current_instructions
WITH newest AS (
    SELECT file_id, area, device_id, order_no FROM exchange_files
    WHERE direction = 'received' AND file_name = 'DEV0323.TXT' AND order_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area, device_id
        ORDER BY saved_at DESC, file_id DESC) = 1
), on_device AS (
    SELECT area, device_id, order_no, try_cast(f[2] AS INT) AS shift_no, f[3] AS product_code,
           f[4] AS store_code, line_no,
           try_cast(regexp_extract(f[5], '^[0-9]{1,9}$') AS INT) AS device_price,
           try_cast(regexp_extract(f[8], '^[0-9]{1,9}$') AS INT) AS device_qty
    FROM file_lines SEMI JOIN newest USING (file_id)
    WHERE f[1] = 'CS' AND regexp_full_match(f[2], '[0-9]{1,9}') AND len(f) >= 8
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, shift_no, product_code, store_code)
), on_host AS (
    FROM current_instructions SEMI JOIN newest USING (area, device_id, order_no)
)
SELECT area, device_id, order_no, shift_no, product_code, store_code,
       qty AS host_qty, device_qty, unit_price AS host_price, device_price,
       CASE WHEN line_no IS NULL THEN 'host_only' WHEN change_id IS NULL THEN 'device_only'
            WHEN qty IS NOT DISTINCT FROM device_qty
                AND unit_price IS NOT DISTINCT FROM device_price
                THEN 'same'
            ELSE 'differs' END AS finding
FROM on_host FULL JOIN on_device
    USING (area, device_id, order_no, shift_no, product_code, store_code)
