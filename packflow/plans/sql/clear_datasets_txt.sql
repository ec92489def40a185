-- uses: servable_orders
SELECT area, device_id, order_type, file_name, if(device_family = 'txt', 'CS', '') AS file_text,
       count(*) AS orders_done
FROM servable_orders
JOIN (VALUES (111, 'HST0121.TXT'), (112, 'HST0122.TXT'), (113, 'HST0129.TXT'),
             (114, 'HST0133.TXT'), (115, 'HST0123.TXT')) AS markers (order_type, file_name)
USING (order_type)
WHERE device_family <> 'csv'
GROUP BY ALL
