-- uses: servable_orders
WITH records AS (
    SELECT if(text_kind IN ('origin', 'additive'), 13, 14) AS order_type,
           CASE text_kind WHEN 'storage' THEN 'SFM006' WHEN 'advert' THEN 'SFM009' ELSE 'SFM005' END
               AS file_key,
           row_number() OVER (ORDER BY text_code, text_kind) AS place,
           text_code::VARCHAR AS codes, label_text
    FROM label_texts WHERE text_kind IN ('origin', 'additive', 'storage', 'advert')
    UNION ALL
    SELECT 14, 'SFM007', row_number() OVER (ORDER BY text_code::VARCHAR), text_code || ',1',
        label_text
    FROM label_texts WHERE text_kind = 'shift'
    UNION ALL
    SELECT 14, 'SFM008', row_number() OVER (ORDER BY text_code, group_code),
           group_code || ',' || text_code, label_text[:10]
    FROM (
        SELECT *, unnest((SELECT list(text_code) FROM label_texts WHERE text_kind = 'tray_group'))
                      AS group_code
        FROM label_texts WHERE text_kind = 'tray'
    )
)
SELECT area, device_id, file_key || '.csv' AS file_name,
       row_number() OVER (file ORDER BY place)::INT AS line_no,
       concat(file_key, ',2,', codes, ',', label_text) AS line_text,
       NOT bool_or(regexp_matches(coalesce(label_text, ''), '[,\r\n]')) OVER file AS publishable
FROM (SELECT DISTINCT area, device_id, order_type FROM servable_orders WHERE device_family = 'csv')
JOIN records USING (order_type)
WINDOW file AS (PARTITION BY area, device_id, file_key)
