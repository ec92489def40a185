-- uses: servable_orders
WITH requests AS (
    SELECT area, device_id, device_family, bool_or(order_type = 120) AS forced
    FROM servable_orders
    WHERE order_type = 20 OR (order_type = 120 AND device_family <> 'smd')
    GROUP BY ALL
), copies AS (
    SELECT area, device_id, pull_id, substr(raw_line, 1, 128) AS record_text, count(*) AS copies
    FROM result_lines l
    WHERE pull_id NOT IN (SELECT pull_id FROM result_lines WHERE length(raw_line) < 128)
      AND NOT EXISTS (SELECT 1 FROM exchange_files x
                      WHERE x.area = l.area AND x.device_id = l.device_id AND direction = 'sent'
                        AND file_name = 'HST0125.TXT' AND saved_at >= loaded_at)
    GROUP BY ALL
), collected AS (
    SELECT area, device_id, sum(results)::BIGINT AS results
    FROM (SELECT area, device_id, record_text, max(copies) AS results FROM copies GROUP BY ALL)
    GROUP BY ALL
)
SELECT area, device_id, 'HST0124.TXT' AS file_name,
       if(forced, 0, coalesce(results, 0)) AS start_position,
       'CS,' || start_position || ',' || chr(10) AS file_text
FROM requests LEFT JOIN collected USING (area, device_id) WHERE device_family <> 'csv'
UNION ALL
SELECT area, device_id, 'HST0201.TXT', NULL, '' FROM requests WHERE device_family <> 'csv'
UNION ALL
SELECT area, device_id, 'SFD002.csv', NULL, chr(65279) || chr(10) || 'SFD002,2,00,,,,,,,' || chr(10)
FROM requests WHERE device_family = 'csv'
