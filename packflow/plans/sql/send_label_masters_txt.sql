-- uses: servable_orders
WITH files (text_kind, file_name, order_type, file_seq) AS (VALUES
    ('origin', 'HST0029.TXT', 13, 1), ('additive', 'HST0029.TXT', 13, 1),
    ('storage', 'HST0031.TXT', 14, 1), ('shift', 'HST0033.TXT', 14, 2),
    ('tray', 'HST0032.TXT', 14, 3), ('advert', 'HST0030.TXT', 14, 4),
    ('message', 'HST0027.TXT', 14, 5)
)
SELECT area, device_id, file_name, order_type, file_seq, count(*) AS records,
       string_agg(concat('CS,', text_code, ',', label_text, ',', chr(10)), ''
                  ORDER BY text_code, text_kind) AS file_text,
       NOT bool_or(regexp_matches(coalesce(label_text, ''), '[,\r\n]')) AS publishable
FROM (SELECT DISTINCT area, device_id, device_family, order_type FROM servable_orders)
JOIN files USING (order_type) JOIN label_texts USING (text_kind)
WHERE device_family = 'smd' OR (device_family = 'txt' AND text_kind <> 'message')
GROUP BY ALL
