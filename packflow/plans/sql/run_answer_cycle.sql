-- uses: servable_orders, csv_data_lines, acknowledged_orders, settled_deliveries
-- uses: counted_acks, device_tier
WITH pull_lines AS (
    SELECT false AS is_csv, pull_id, area, device_id, loaded_at, line_no, raw_line[:128] AS record,
           max(order_id) OVER pull AS order_id, min(length(raw_line)) OVER pull < 128 AS broken,
           NULL AS product_code
    FROM result_lines WINDOW pull AS (PARTITION BY pull_id)
    UNION ALL
    SELECT true, file_id, x.area, x.device_id, x.saved_at, line_no, line_text, x.order_id,
           coalesce(broken, false), f[3]
    FROM exchange_files x LEFT JOIN csv_data_lines USING (file_id)
    WHERE x.direction = 'received' AND x.file_name = 'RFD100.csv'
), owned AS (
    SELECT l.*, row_number() OVER (PARTITION BY is_csv, pull_id, record ORDER BY line_no)
               AS occurrence
    FROM pull_lines l JOIN servable_orders USING (order_id)
    WHERE is_csv = (device_family = 'csv')
      AND (order_type = 20 OR (order_type = 120 AND device_family <> 'smd'))
), history AS (
    FROM owned WHERE NOT broken AND record IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_csv, area, device_id, record, occurrence
                               ORDER BY loaded_at, pull_id) = 1
), answered AS (
    SELECT x.order_id, count(*) FILTER (NOT failed) AS accepted, count(*) FILTER (failed) AS refused
    FROM device_tier JOIN exchange_files x USING (file_id)
    JOIN counted_acks a ON a.order_id = x.order_id AND a.file_name = 'RFD001_ANS.csv'
    WHERE send_state = 'sent' AND x.direction = 'sent' AND x.file_name = 'SFD001.csv'
    GROUP BY x.order_id
), judged AS (
    SELECT o.*, all_broken, device_family = 'csv' AS is_csv,
           is_csv AND order_type = 120 AND all_broken IS FALSE AND NOT EXISTS (
               FROM history h
               WHERE h.area = o.area AND h.device_id = o.device_id AND product_code <> ''
           ) AS nothing_to_purge
    FROM servable_orders o
    LEFT JOIN (SELECT order_id, bool_and(broken) AS all_broken FROM owned GROUP BY order_id)
    USING (order_id)
)
SELECT order_id, area, device_id, order_type,
       CASE WHEN all_broken THEN 3
            WHEN order_type = 120 AND device_family = 'smd' THEN 2
            WHEN order_type IN (20, 120) AND all_broken IS NULL THEN 1
            WHEN order_type = 20 OR (order_type = 120 AND NOT is_csv) OR nothing_to_purge THEN 2
            WHEN is_csv THEN a.order_status ELSE coalesce(d.order_status, 1) END AS order_status,
       (SELECT count(*) FROM history h WHERE h.order_id = j.order_id) AS stored_results,
       coalesce(if(is_csv, accepted, d.confirmed_rows), 0) AS confirmed_rows,
       coalesce(if(is_csv, refused, 0), 0) AS rejected_rows, nothing_to_purge
FROM judged j
JOIN acknowledged_orders a USING (order_id)
LEFT JOIN settled_deliveries d USING (order_id)
LEFT JOIN answered USING (order_id)
