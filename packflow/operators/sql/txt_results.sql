-- The fixed-width results, typed.
-- uses: txt_history
SELECT * EXCLUDE (label_start, label_end),
       process_date + label_start AS started_at,
       process_date + CASE WHEN label_end < label_start THEN 1 ELSE 0 END + label_end AS ended_at,
       date_diff('second', started_at, ended_at) AS seconds
FROM (
    SELECT pull_id, line_no, area, device_id, order_no, loaded_at,
           try_cast(regexp_extract(t[1:2], '^[0-9]+$') AS INT) AS shift_no,
           t[3:8] AS product_code,
           t[9:10] AS machine_no,
           t[11:16] AS store_code,
           t[42:42] AS pricing_mode,
           t[128:128] AS system_type,
           try_cast(regexp_extract(t[17:21], '^[0-9]+$') AS BIGINT) AS unit_price,
           try_cast(regexp_extract(t[22:25], '^[0-9]+$') AS BIGINT) AS unit_cost,
           try_cast(regexp_extract(t[71:75], '^[0-9]+$') AS BIGINT) AS special_price,
           try_cast(regexp_extract(t[76:79], '^[0-9]+$') AS BIGINT) AS instructed_qty,
           try_cast(regexp_extract(t[30:33], '^[0-9]+$') AS BIGINT) AS actual_qty,
           try_cast(regexp_extract(t[34:41], '^[0-9]+$') AS BIGINT) AS actual_weight,
           try_cast(regexp_extract(t[44:51], '^[0-9]+$') AS BIGINT) AS actual_amount,
           try_strptime('20' || regexp_extract(t[52:57], '^[0-9]+$'), '%Y%m%d')::DATE
               AS process_date,
           try_strptime('20' || regexp_extract(t[82:87], '^[0-9]+$'), '%Y%m%d')::DATE
               AS expiry_date,
           try_strptime(regexp_extract(t[90:95], '^[0-9]+$'), '%H%M%S')::TIME AS label_start,
           try_strptime(regexp_extract(t[96:101], '^[0-9]+$'), '%H%M%S')::TIME AS label_end
    FROM (SELECT *, record_text AS t FROM txt_history)
)
