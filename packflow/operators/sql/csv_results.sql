-- The CSV results, typed.
-- uses: csv_history
SELECT * EXCLUDE (label_start, label_end),
       process_date + label_start AS started_at,
       process_date + CASE WHEN label_end < label_start THEN 1 ELSE 0 END + label_end AS ended_at
FROM (
    SELECT file_id, line_no, area, device_id, order_no, saved_at AS loaded_at,
           try_cast(regexp_extract(f[2], '^[0-9]{1,9}$') AS INT) AS shift_no,
           f[3] AS product_code,
           f[4] AS machine_no,
           f[5] AS store_code,
           try_strptime(regexp_extract(f[6], '^[0-9]{8}$'), '%Y%m%d')::DATE AS process_date,
           f[7] AS pricing_mode,
           try_cast(regexp_extract(f[8], '^[0-9]{1,9}$') AS BIGINT) AS unit_price,
           try_cast(regexp_extract(f[9], '^[0-9]{1,9}$') AS BIGINT) AS actual_qty,
           try_cast(regexp_extract(f[10], '^[0-9]{1,9}$') AS BIGINT) AS actual_weight,
           try_cast(regexp_extract(f[11], '^[0-9]{1,9}$') AS BIGINT) AS actual_amount,
           try_strptime(regexp_extract(f[12], '^[0-9]{6}$'), '%H%M%S')::TIME AS label_start,
           try_strptime(regexp_extract(f[13], '^[0-9]{6}$'), '%H%M%S')::TIME AS label_end
    FROM csv_history
)
