-- One row per acknowledgement, with or without rows.
-- uses: ack_rows
SELECT x.file_id, x.area, x.device_id, x.order_id, x.file_name, x.file_name[:-9] AS tag,
       count(*) FILTER (row_class = 'fatal') AS fatal_rows,
       count(*) FILTER (row_class = 'tolerated') AS tolerated_rows,
       coalesce(sum(try_cast(regexp_extract(f[5], '^[0-9]{1,9}$') AS BIGINT))
                FILTER (row_class = 'summary'), 0)::BIGINT AS accepted,
       fatal_rows > 0 AS failed,
       string_agg(concat('ERROR: Line:', f[3], ' Msg:', f[4], chr(10)), '' ORDER BY line_no)
           FILTER (row_class = 'fatal') AS error_text
FROM exchange_files x LEFT JOIN ack_rows r USING (file_id)
WHERE x.direction = 'received' AND ends_with(x.file_name, '_ANS.csv')
GROUP BY x.file_id, x.area, x.device_id, x.order_id, x.file_name
