-- uses: file_lines
WITH held AS (
    SELECT area, device_id, f[4] AS product_code, saved_at AS sent_at, f[64] AS device_mode,
           try_cast(regexp_extract(CASE f[64] WHEN '0' THEN f[65] WHEN '1' THEN f[66] END,
                                   '^[0-9]{1,9}$') AS INT) AS device_price
    FROM file_lines
    WHERE direction = 'sent' AND file_name = 'SFM001.csv' AND f[1] = 'SFM001' AND len(f) >= 66
    QUALIFY row_number() OVER (
        PARTITION BY area, device_id, f[4] ORDER BY saved_at DESC, file_id DESC, line_no DESC
    ) = 1 AND f[2] <> '3'
)
SELECT area, device_id, product_code, sent_at, device_mode, pricing_mode AS host_mode,
       device_price, unit_price AS host_price,
       CASE WHEN p.product_code IS NULL THEN 'not_in_master'
            WHEN device_mode IS DISTINCT FROM pricing_mode THEN 'mode'
            WHEN device_price IS DISTINCT FROM unit_price THEN 'price' END AS reason
FROM held LEFT JOIN products p USING (product_code)
WHERE reason IS NOT NULL
