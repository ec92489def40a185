-- uses: servable_orders, order_values
WITH contents AS (
    SELECT order_id, bool_or(regexp_matches(concat(array_to_string(
               [if(order_type > 100,
                   regexp_replace(t, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), t)
                FOR t IN texts], '')), '[,\r\n]')) AS corrupt
    FROM order_values WHERE due GROUP BY order_id
), judged AS (
    SELECT o.*, CASE WHEN corrupt THEN 'unsendable' WHEN NOT corrupt THEN 'waiting'
                     ELSE 'empty' END AS own
    FROM servable_orders o LEFT JOIN contents USING (order_id)
    ANTI JOIN (FROM exchange_files WHERE direction = 'sent' AND NOT ends_with(file_name, '.tmp'))
        USING (order_id)
    WHERE order_type BETWEEN 11 AND 15 OR order_type BETWEEN 111 AND 115 AND device_family = 'csv'
), uncleared AS (
    SELECT DISTINCT area, device_id, 15 AS order_type, true AS refill FROM work_orders
    WHERE order_type = 115 AND order_status = 1
      AND order_id NOT IN (SELECT order_id FROM judged WHERE own <> 'waiting')
)
SELECT order_id, area, device_id, order_type,
       if(own = 'empty' AND refill, 'waiting', own) AS outcome,
       CASE outcome WHEN 'waiting' THEN 1 WHEN 'empty' THEN 2 ELSE 3 END AS order_status,
       CASE outcome WHEN 'waiting' THEN judged.memo WHEN 'empty' THEN ''
                    ELSE 'a value holds a comma or a line break' END AS memo
FROM judged LEFT JOIN uncleared USING (area, device_id, order_type)
